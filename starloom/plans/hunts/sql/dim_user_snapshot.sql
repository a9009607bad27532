-- uses: user_rows
SELECT hex(id) AS user_id, first_name, last_name, number, street,
       city_name AS city, country_name AS country,
       CASE WHEN logs = 0 THEN 'Starter' WHEN logs <= 3 THEN 'Amateur'
            WHEN logs <= 10 THEN 'Professional' ELSE 'Pirate' END AS experience_level,
       (owned > 0)::INT AS is_dedicator,
       coalesce(if(row_number() OVER w = 1, first_log, NULL), extracted_at) AS scd_start,
       coalesce(lead(extracted_at) OVER w, TIMESTAMP '2040-01-01') AS scd_end,
       (row_number() OVER w)::INT AS scd_version,
       lead(extracted_at) OVER w IS NULL AS scd_active
FROM (
    SELECT u.*, count(l.id) AS logs, min(l.log_time) AS first_log
    FROM user_rows u
    LEFT JOIN treasure_log l ON l.hunter_id = u.id AND l.log_time < u.extracted_at
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY id ORDER BY extracted_at)
