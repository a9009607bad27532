-- uses: reply_hours
SELECT hex(city_id) AS city_id, start_date, fetched_at,
       count(*) FILTER (weather_type = 'RAIN') AS rain_rows,
       count(*) FILTER (weather_type = 'NO RAIN') AS dry_rows,
       count(*) FILTER (weather_type = 'UNKNOWN') AS unknown_rows
FROM (SELECT city_id, start_date, max(fetched_at) AS fetched_at FROM weather_response GROUP BY ALL)
LEFT JOIN (FROM reply_hours WHERE is_last) USING (city_id, start_date)
GROUP BY ALL
