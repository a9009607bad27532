SELECT (row_number() OVER (ORDER BY log_count DESC, city_id))::INT AS position, *
FROM (
    SELECT hex(c.city_id) AS city_id, city_name, latitude, longitude, count(log_time) AS log_count
    FROM treasure_log l
    JOIN treasure t ON t.id = l.treasure_id
    JOIN city c ON c.city_id = t.city_city_id
    GROUP BY ALL
)
QUALIFY position <= 10
