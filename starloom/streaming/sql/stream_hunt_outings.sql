WITH gaps AS (
    SELECT *, log_time > lag(log_time) OVER (PARTITION BY hunter_id ORDER BY log_time)
                         + INTERVAL 2 HOUR AS after_pause
    FROM treasure_log
    WHERE hunter_id IS NOT NULL AND log_time IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY hunter_id ORDER BY log_time) AS outing
    FROM gaps
)
SELECT hex(hunter_id) AS hunter_id, min(log_time) AS first_log, max(log_time) AS last_log,
       count(*) AS log_count, count(*) FILTER (log_type = 2) AS found_count
FROM numbered
GROUP BY hunter_id, outing
