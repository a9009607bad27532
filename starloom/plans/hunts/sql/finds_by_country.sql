-- uses: fact_users
SELECT string_split(address, ' ')[-1] AS country, count(*) AS found_count
FROM fact_users
GROUP BY ALL
