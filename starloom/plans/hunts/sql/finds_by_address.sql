-- uses: fact_users
SELECT address, count(*) AS found_count
FROM fact_users
GROUP BY ALL
