-- uses: typed_treasures
WITH finds AS (
    SELECT *, date_trunc('month', received_at)::DATE AS seen_month
    FROM treasure_log
    WHERE log_type = 2
), runs AS (
    SELECT run, (SELECT min(log_time)::DATE FROM finds WHERE seen_month <= run) AS first_day
    FROM (SELECT date_trunc('month', received_at)::DATE AS run FROM treasure_log
          UNION SELECT date_trunc('month', extracted_at)::DATE FROM user_table)
), known AS (
    SELECT id AS hunter_id, date_trunc('month', min(extracted_at))::DATE AS since
    FROM user_table
    GROUP BY id
), attempts AS (
    SELECT hex(f.id) AS log_id, seen_month, run, session_start::DATE AS session_day,
           CASE WHEN (since <= run) IS NOT TRUE THEN 'user'
                WHEN t.treasure_id IS NULL THEN 'treasure_type'
                WHEN (session_start::DATE BETWEEN first_day AND DATE '2100-01-01') IS NOT TRUE
                    THEN 'day'
                WHEN log_time IS NULL THEN 'log_time' END AS failed
    FROM finds f
    JOIN runs ON run >= seen_month
    LEFT JOIN known USING (hunter_id)
    LEFT JOIN typed_treasures t ON t.treasure_id = f.treasure_id
)
SELECT log_id, seen_month, first(failed ORDER BY run) AS first_reason,
       min(run) FILTER (failed IS NULL) AS loaded_month,
       min(session_day) FILTER (failed IS NULL) AS date, last(failed ORDER BY run) AS reason
FROM attempts
GROUP BY log_id, seen_month
