-- uses: user_rows
SELECT row_number() OVER (ORDER BY id) AS user_sk, hex(id) AS user_id, first_name, last_name,
       address, 'Starter' AS experience_level, 'No' AS is_dedicator,
       least(extracted_at,
             (SELECT min(log_time) FROM treasure_log WHERE hunter_id = u.id AND log_type = 2)
       ) AS scd_start,
       TIMESTAMP '2040-01-01' AS scd_end, 1 AS scd_version, true AS scd_active
FROM user_rows u
WHERE extracted_at = (SELECT min(extracted_at) FROM user_table)
