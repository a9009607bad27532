SELECT hex(hunter_id) AS hunter_id, len(times) AS found_count,
       times[1] AS amateur_at, times[4] AS professional_at, times[11] AS pirate_at
FROM (
    SELECT hunter_id, list(log_time ORDER BY log_time) AS times
    FROM treasure_log
    WHERE log_type = 2 AND hunter_id IS NOT NULL AND log_time IS NOT NULL
    GROUP BY ALL
)
