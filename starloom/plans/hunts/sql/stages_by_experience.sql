-- uses: fact_users
SELECT experience_level, (sum(size) // count(*))::BIGINT AS average_num_stages,
       sum(size)::BIGINT AS total_stages, count(*) AS found_count
FROM fact_users
GROUP BY ALL
