-- uses: fact_users, fact_rain
SELECT f.difficulty, f.weekday, r.rain_category, f.experience_level, count(*) AS found_count,
       count(DISTINCT f.user_id) AS hunter_count,
       (sum(f.duration) // count(*))::BIGINT AS average_duration
FROM fact_users f JOIN fact_rain r USING (log_id)
GROUP BY CUBE (f.difficulty, f.weekday, r.rain_category, f.experience_level)
HAVING count(*) > 0
