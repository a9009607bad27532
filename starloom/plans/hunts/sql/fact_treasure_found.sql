-- uses: fact_users, fact_rain
SELECT f.treasure_found_id, log_id, f.user_sk, f.user_id, f.scd_version, f.treasure_type_sk,
       f.day_sk, r.rain_id, f.duration, TIMESTAMP '2024-04-01' AS creation_date, 1 AS constant
FROM fact_users f JOIN fact_rain r USING (log_id)
