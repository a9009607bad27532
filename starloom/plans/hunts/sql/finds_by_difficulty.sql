-- uses: fact_rows
SELECT difficulty, count(*) AS found_count
FROM fact_rows
GROUP BY ALL
