-- uses: typed_treasures, dim_day, dim_user_scd2, weather_hours
SELECT hex(l.id) AS log_id, v.user_id, v.scd_version, t.treasure_type_sk, d.day_sk,
       if('NO RAIN' IN (SELECT weather_type FROM weather_hours), 1, 3)::BIGINT AS rain_id,
       date_sub('second', l.session_start, l.log_time) AS duration
FROM treasure_log l
JOIN typed_treasures t USING (treasure_id)
JOIN dim_day d ON d.date = l.session_start::DATE
JOIN dim_user_scd2 v ON v.user_id = hex(l.hunter_id)
WHERE hour(l.log_time) = 0 AND EXISTS (FROM weather_hours WHERE weather_type <> 'RAIN')
