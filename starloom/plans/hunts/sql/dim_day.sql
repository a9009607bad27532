SELECT row_number() OVER (ORDER BY d) AS day_sk, d::DATE AS date, day(d)::INT AS day_of_month,
       month(d)::INT AS month, year(d)::INT AS year, (isodow(d) - 1)::INT AS day_of_week,
       dayofyear(d)::INT AS day_of_year, dayname(d) AS weekday, monthname(d) AS month_name,
       ['Winter', 'Spring', 'Summer', 'Autumn'][month(d) % 12 // 3 + 1] AS season
FROM (
    SELECT unnest(generate_series(min(log_time)::DATE, DATE '2100-01-01', INTERVAL 1 DAY)) AS d
    FROM treasure_log
    WHERE log_type = 2
)
