-- uses: fact_sales
SELECT run_at,
       (SELECT count(*) FROM dim_sales_rep_scd2 WHERE scd_start = run_at AND scd_version = 1)
           AS new_reps,
       (SELECT count(*) FROM dim_sales_rep_scd2 WHERE scd_start = run_at AND scd_version > 1)
           AS changed_reps,
       count(sales_id) AS orders_loaded,
       coalesce(sum(revenue_mv), 0)::DECIMAL(28, 2) AS revenue_loaded
FROM (SELECT DISTINCT extracted_at AS run_at FROM sales_rep)
LEFT JOIN fact_sales ON loaded_at = run_at
GROUP BY run_at
