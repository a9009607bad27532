-- uses: fact_rows
SELECT log_id, date, size, visibility, duration
FROM fact_rows
WHERE difficulty = 0 AND terrain = 0 AND date BETWEEN DATE '2023-09-01' AND DATE '2023-12-31'
