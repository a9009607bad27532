-- uses: user_rows
WITH counted AS (
    SELECT u.id, extracted_at, first_name, last_name, address, owned,
           extracted_at = (SELECT min(extracted_at) FROM user_table) AS is_initial,
           count(l.id) AS all_finds, min(l.log_time) AS first_find
    FROM user_rows u
    LEFT JOIN treasure_log l ON l.hunter_id = u.id AND l.log_type = 2 AND l.log_time < extracted_at
    GROUP BY u.id, extracted_at, first_name, last_name, address, owned
), attributed AS (
    SELECT *, if(is_initial, 0, all_finds) AS finds,
           if(owned > 0 AND NOT is_initial, 'Yes', 'No') AS is_dedicator
    FROM counted
), opened AS (
    SELECT * FROM attributed
    QUALIFY [address, is_dedicator] IS DISTINCT FROM
            lag([address, is_dedicator]) OVER (PARTITION BY id ORDER BY extracted_at)
)
SELECT row_number() OVER (ORDER BY extracted_at, id) AS user_sk, hex(id) AS user_id,
       first_name, last_name, address,
       CASE WHEN finds = 0 THEN 'Starter' WHEN finds <= 3 THEN 'Amateur'
            WHEN finds <= 10 THEN 'Professional' ELSE 'Pirate' END AS experience_level,
       is_dedicator,
       coalesce(if(is_initial, first_find, NULL), extracted_at) AS scd_start,
       coalesce(lead(extracted_at) OVER w, TIMESTAMP '2040-01-01') AS scd_end,
       (row_number() OVER w)::INT AS scd_version,
       lead(extracted_at) OVER w IS NULL AS scd_active
FROM opened
WINDOW w AS (PARTITION BY id ORDER BY extracted_at)
