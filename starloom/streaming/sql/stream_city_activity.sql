SELECT hex(city_city_id) AS city_id, date_trunc('hour', log_time) AS hour_start,
       count(*) AS log_count, count(*) FILTER (log_type = 2) AS found_count,
       count(*) FILTER (received_at > log_time + INTERVAL 1 HOUR) AS late_count
FROM treasure_log l JOIN treasure t ON t.id = l.treasure_id
WHERE log_time IS NOT NULL AND city_city_id IS NOT NULL
GROUP BY ALL
