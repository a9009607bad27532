-- uses: fact_users
SELECT experience_level, (sum(duration) // count(*))::BIGINT AS average_duration
FROM fact_users
GROUP BY ALL
