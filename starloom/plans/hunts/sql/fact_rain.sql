-- The facts with the rain at their city and hour.
-- uses: fact_rows, rain_by_hour
SELECT f.*, coalesce(r.rain_id, 3) AS rain_id,
       ['No Rain', 'With Rain', 'Unknown'][coalesce(r.rain_id, 3)] AS rain_category
FROM fact_rows f
LEFT JOIN rain_by_hour r ON r.city_id = f.city_id AND r.hour_start = date_trunc('hour', f.log_time)
