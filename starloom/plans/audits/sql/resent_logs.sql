SELECT hex(hunter_id) AS hunter_id, hex(treasure_id) AS treasure_id, log_time, session_start,
       log_type, hex(first(id ORDER BY received_at, id)) AS first_log_id, count(*) - 1 AS extra_logs
FROM treasure_log
WHERE hunter_id IS NOT NULL AND treasure_id IS NOT NULL AND log_time IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
