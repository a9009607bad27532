SELECT hex(hunter_id) AS hunter_id, count(*) FILTER (log_type = 2) AS found_count,
       min(log_time) FILTER (log_type = 2) AS first_find,
       max(log_time) FILTER (log_type = 2) AS last_find,
       CASE WHEN found_count = 0 THEN 'Starter' WHEN found_count <= 3 THEN 'Amateur'
            WHEN found_count <= 10 THEN 'Professional' ELSE 'Pirate' END AS experience_level
FROM treasure_log
WHERE hunter_id IS NOT NULL
GROUP BY hunter_id
