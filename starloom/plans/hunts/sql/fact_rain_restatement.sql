-- uses: fact_rain, reply_hours
SELECT f.log_id,
       CASE WHEN bool_or(h.weather_type = 'RAIN') THEN 2
            WHEN bool_or(h.weather_type = 'NO RAIN') THEN 1 ELSE 3 END::BIGINT AS old_rain_id,
       f.rain_id AS new_rain_id
FROM fact_rain f
LEFT JOIN (FROM reply_hours WHERE is_first) h
    ON h.city_id = f.city_id AND date_trunc('hour', h.observed_at) = date_trunc('hour', f.log_time)
GROUP BY f.log_id, f.rain_id
HAVING old_rain_id <> new_rain_id
