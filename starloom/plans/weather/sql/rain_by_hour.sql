-- The rain key of every city and clock hour that has a current hourly row.
-- uses: reply_hours
SELECT city_id, date_trunc('hour', observed_at) AS hour_start,
       CASE WHEN bool_or(weather_type = 'RAIN') THEN 2
            WHEN bool_or(weather_type = 'NO RAIN') THEN 1 ELSE 3 END::BIGINT AS rain_id
FROM reply_hours
WHERE is_last
GROUP BY ALL
