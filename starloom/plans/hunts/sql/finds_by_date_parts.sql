-- uses: fact_rows
SELECT day_of_month, weekday, month_name, season, count(*) AS total_caches_searched
FROM fact_rows
GROUP BY ALL
