-- uses: fact_rows, dim_user_scd2, rain_by_hour
WITH shapes AS (
    SELECT t.id AS treasure_id, t.city_city_id AS city_id, t.difficulty, t.terrain,
           count(*) AS size, max(s.visibility) AS visibility
    FROM treasure t
    JOIN treasure_stages b ON b.treasure_id = t.id
    LEFT JOIN stage s ON s.id = b.stages_id
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY l.log_time, l.id) AS treasure_found_id, hex(l.id) AS log_id,
       (SELECT coalesce(max(v.scd_version), 1) FROM dim_user_scd2 v
        WHERE v.user_id = hex(l.hunter_id) AND v.scd_start <= l.log_time) AS scd_version,
       150 * difficulty + 30 * terrain + 3 * (size - 1) + visibility + 1 AS treasure_type_sk,
       l.session_start::DATE - DATE '2020-01-01' + 1 AS day_sk,
       coalesce(r.rain_id, 3)::BIGINT AS rain_id,
       date_sub('second', l.session_start, l.log_time) AS duration,
       hex(l.id) NOT IN (SELECT log_id FROM fact_rows) AS recovered
FROM treasure_log l
JOIN shapes t USING (treasure_id)
LEFT JOIN rain_by_hour r ON r.city_id = t.city_id AND r.hour_start = date_trunc('hour', l.log_time)
WHERE l.log_type = 2 AND l.log_time IS NOT NULL AND l.hunter_id IN (SELECT id FROM user_table)
  AND l.session_start::DATE BETWEEN DATE '2020-01-01' AND DATE '2040-01-01'
  AND difficulty BETWEEN 0 AND 4 AND terrain BETWEEN 0 AND 4
  AND size BETWEEN 1 AND 10 AND visibility BETWEEN 0 AND 2
