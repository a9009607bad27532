-- uses: fact_sales
WITH views AS (
    SELECT date_sk, revenue_mv, office, true AS as_booked
    FROM fact_sales JOIN dim_sales_rep_scd2 USING (sales_rep_sk)
    UNION ALL
    SELECT date_sk, revenue_mv, office, false
    FROM fact_sales JOIN dim_sales_rep_scd2 USING (sales_rep_id)
    WHERE scd_active
)
SELECT year, quarter, office,
       count(*) FILTER (as_booked) AS booked_orders,
       coalesce(sum(revenue_mv) FILTER (as_booked), 0)::DECIMAL(28, 2) AS booked_revenue,
       count(*) FILTER (NOT as_booked) AS current_orders,
       coalesce(sum(revenue_mv) FILTER (NOT as_booked), 0)::DECIMAL(28, 2) AS current_revenue
FROM views JOIN dim_sales_day USING (date_sk)
GROUP BY ALL
