SELECT order_date, sales_rep_id, count(*) AS order_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
FROM (
    SELECT DISTINCT ON (order_id) * FROM sales_order
    WHERE order_date IS NOT NULL AND sales_rep_id IS NOT NULL
    ORDER BY order_id, entered_at
)
GROUP BY ALL
