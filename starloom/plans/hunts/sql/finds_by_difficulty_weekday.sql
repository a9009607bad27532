-- uses: fact_rows
SELECT difficulty, weekday, count(*) AS total_caches_searched
FROM fact_rows
GROUP BY ALL
