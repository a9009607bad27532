-- uses: fact_rain
SELECT difficulty, (sum(treasure_found_id) // count(*))::BIGINT AS avg_caches_searched,
       count(*) AS found_count
FROM fact_rain
WHERE rain_id = 2
GROUP BY ALL
