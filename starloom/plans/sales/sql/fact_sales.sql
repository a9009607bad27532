-- Every run tries every row that it sees; an order's first success is its fact.
-- uses: dim_sales_day, dim_sales_rep_scd2
SELECT o.order_id AS sales_id, d.date_sk, v.sales_rep_sk, v.sales_rep_id, v.scd_version,
       o.amount AS revenue_mv, 1 AS count_mv, run_at AS loaded_at
FROM sales_order o
JOIN (SELECT DISTINCT extracted_at AS run_at FROM sales_rep) ON o.entered_at <= run_at
JOIN dim_sales_day d ON d.date = o.order_date
JOIN dim_sales_rep_scd2 v ON v.sales_rep_id = o.sales_rep_id AND v.scd_start <= run_at
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_at, entered_at, scd_version DESC) = 1
