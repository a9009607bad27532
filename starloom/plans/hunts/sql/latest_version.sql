-- uses: dim_user_scd2, user_profile
SELECT user_id, v.scd_version, v.scd_start, v.address, v.experience_level,
       p.experience_level AS current_level, v.experience_level <> p.experience_level AS is_stale
FROM dim_user_scd2 v JOIN user_profile p USING (user_id)
QUALIFY scd_version = max(scd_version) OVER (PARTITION BY user_id)
