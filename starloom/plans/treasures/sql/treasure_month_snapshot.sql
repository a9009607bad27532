WITH so_far AS (
    SELECT t.id, month_start, l.hunter_id, l.log_time, l.log_type = 2 AS is_find,
           max(l.log_time) FILTER (l.log_type = 2) OVER (PARTITION BY t.id, month_start) AS last_find
    FROM (
        SELECT id, unnest(generate_series(DATE '2023-08-01', DATE '2024-03-01', INTERVAL 1 MONTH))
                   AS month_start
        FROM treasure
    ) t
    LEFT JOIN (FROM treasure_log WHERE log_type IN (1, 2)) l
        ON l.treasure_id = t.id AND l.log_time < month_start + INTERVAL 1 MONTH
)
SELECT hex(id) AS treasure_id, month_start::DATE AS month_start,
       count(*) FILTER (is_find AND log_time >= month_start) AS found_count,
       count(*) FILTER (NOT is_find AND log_time >= month_start) AS miss_count,
       count(*) FILTER (is_find) AS finds_to_date,
       count(DISTINCT hunter_id) FILTER (is_find) AS finders_to_date,
       last_find,
       count(*) FILTER (NOT is_find AND coalesce(log_time > last_find, true)) AS misses_since_find
FROM so_far
GROUP BY id, month_start, last_find
