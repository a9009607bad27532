-- uses: fact_rows
SELECT if(terrain = 0, 'Physical', 'Virtual') AS cache_type, count(*) AS found_count
FROM fact_rows
GROUP BY ALL
