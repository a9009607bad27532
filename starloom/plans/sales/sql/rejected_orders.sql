-- uses: fact_sales
SELECT order_id, order_date, sales_rep_id, amount,
       if(order_date <= DATE '2100-01-01', 'sales_rep', 'date') AS reason
FROM sales_order
WHERE entered_at <= (SELECT max(extracted_at) FROM sales_rep)
  AND order_id NOT IN (SELECT sales_id FROM fact_sales)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY entered_at) = 1
