-- uses: fact_rows
SELECT hex(l.id) AS log_id, hex(l.hunter_id) AS hunter_id, hex(l.treasure_id) AS treasure_id,
       CASE WHEN NOT EXISTS (FROM user_table u WHERE u.id = l.hunter_id) THEN 'user'
            WHEN NOT EXISTS (FROM typed_treasures t WHERE t.treasure_id = l.treasure_id)
                THEN 'treasure_type'
            WHEN NOT EXISTS (FROM dim_day d WHERE d.date = l.session_start::DATE) THEN 'day'
            ELSE 'log_time' END AS reason
FROM treasure_log l
WHERE l.log_type = 2 AND hex(l.id) NOT IN (SELECT log_id FROM fact_rows)
