-- uses: fact_users
SELECT visibility, count(*) AS found_count
FROM fact_users
WHERE experience_level = 'Professional'
GROUP BY ALL
