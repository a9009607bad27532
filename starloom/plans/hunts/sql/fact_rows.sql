-- The finds that become facts, with their treasure type and day.
-- uses: typed_treasures, dim_day
SELECT row_number() OVER (ORDER BY l.log_time, l.id) AS treasure_found_id,
       hex(l.id) AS log_id, hex(l.hunter_id) AS user_id, l.log_time, l.received_at,
       date_sub('second', l.session_start, l.log_time) AS duration, t.*, d.*
FROM treasure_log l
JOIN typed_treasures t USING (treasure_id)
JOIN dim_day d ON d.date = l.session_start::DATE
WHERE l.log_type = 2 AND l.log_time IS NOT NULL AND l.hunter_id IN (SELECT id FROM user_table)
