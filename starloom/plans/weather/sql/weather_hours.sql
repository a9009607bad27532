-- uses: reply_hours
SELECT hex(city_id) AS city_id, observed_at, day(observed_at)::INT AS day,
       hour(observed_at)::INT AS hour, weather_code, weather_type
FROM reply_hours
WHERE is_last
