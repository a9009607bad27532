SELECT row_number() OVER (ORDER BY d) AS date_sk, d::DATE AS date, day(d)::INT AS day_of_month,
       month(d)::INT AS month, year(d)::INT AS year, (isodow(d) - 1)::INT AS day_of_week,
       dayofyear(d)::INT AS day_of_year, dayname(d) AS weekday, monthname(d) AS month_name,
       quarter(d)::INT AS quarter
FROM (
    SELECT unnest(generate_series(min(order_date), DATE '2100-01-01', INTERVAL 1 DAY)) AS d
    FROM sales_order
)
