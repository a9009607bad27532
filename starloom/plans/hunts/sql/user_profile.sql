-- uses: user_rows
SELECT hex(u.id) AS user_id, first_name, last_name, address,
       count(l.id) AS found_count, min(l.log_time) AS first_find,
       CASE WHEN found_count = 0 THEN 'Starter' WHEN found_count <= 3 THEN 'Amateur'
            WHEN found_count <= 10 THEN 'Professional' ELSE 'Pirate' END AS experience_level,
       if(owned > 0, 'Yes', 'No') AS is_dedicator
FROM user_rows u
LEFT JOIN treasure_log l ON l.hunter_id = u.id AND l.log_type = 2
WHERE is_latest
GROUP BY u.id, first_name, last_name, address, owned
