-- The facts with the version of their hunter.
-- uses: fact_rows, dim_user_scd2
SELECT f.*, v.user_sk, v.scd_version, v.address, v.experience_level
FROM fact_rows f
JOIN dim_user_scd2 v ON v.user_id = f.user_id AND (v.scd_start <= f.log_time OR v.scd_version = 1)
QUALIFY v.scd_version = max(v.scd_version) OVER (PARTITION BY f.log_id)
