-- uses: fact_rain
SELECT rain_category, (sum(duration) // count(*))::BIGINT AS average_duration
FROM fact_rain
GROUP BY ALL
