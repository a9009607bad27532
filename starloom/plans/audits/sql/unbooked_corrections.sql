-- uses: fact_sales
SELECT order_id, d.date AS booked_order_date, o.order_date AS latest_order_date,
       f.sales_rep_id AS booked_sales_rep_id, o.sales_rep_id AS latest_sales_rep_id,
       f.revenue_mv AS booked_amount, o.amount AS latest_amount
FROM fact_sales f
JOIN dim_sales_day d USING (date_sk)
JOIN (SELECT DISTINCT ON (order_id) * FROM sales_order ORDER BY order_id, entered_at DESC) o
    ON o.order_id = f.sales_id
WHERE d.date IS DISTINCT FROM o.order_date OR f.sales_rep_id IS DISTINCT FROM o.sales_rep_id
   OR f.revenue_mv IS DISTINCT FROM o.amount
