-- uses: rain_by_hour
SELECT *, found_count / search_count AS find_rate,
       search_count / sum(search_count) OVER (PARTITION BY rain_category) AS terrain_share
FROM (
    SELECT t.terrain, ['No Rain', 'With Rain', 'Unknown'][coalesce(rain_id, 3)] AS rain_category,
           count(*) AS search_count, count(*) FILTER (log_type = 2) AS found_count
    FROM treasure_log l
    JOIN treasure t ON t.id = l.treasure_id
    LEFT JOIN rain_by_hour r
        ON r.city_id = t.city_city_id AND r.hour_start = date_trunc('hour', l.log_time)
    WHERE log_type IN (1, 2) AND log_time IS NOT NULL
    GROUP BY ALL
)
