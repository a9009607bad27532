-- uses: dim_user_scd2, fact_users
WITH versions AS (
    SELECT *, user_id NOT IN (
        SELECT hex(id) FROM user_table WHERE extracted_at = (SELECT max(extracted_at) FROM user_table)
    ) AS erased
    FROM dim_user_scd2
)
SELECT user_id, scd_version,
       if(erased, 'Erased', first_name) AS first_name,
       if(erased, 'Erased', last_name) AS last_name,
       if(erased, 'Erased', address) AS address,
       experience_level, scd_start, scd_end, erased,
       (SELECT count(*) FROM fact_users f WHERE f.user_sk = v.user_sk) AS found_count
FROM versions v
