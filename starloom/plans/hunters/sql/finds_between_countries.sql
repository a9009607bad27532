WITH homes AS (
    SELECT id, city_city_id,
           if(extracted_at = min(extracted_at) OVER (PARTITION BY id), '-infinity', extracted_at)
               AS since
    FROM user_table
)
SELECT home.country_code AS home_country, place.country_code AS treasure_country,
       count(*) AS found_count, count(DISTINCT l.hunter_id) AS hunter_count
FROM (FROM treasure_log WHERE log_type = 2 AND log_time IS NOT NULL) l
ASOF JOIN homes h ON h.id = l.hunter_id AND l.log_time >= h.since
JOIN treasure t ON t.id = l.treasure_id
LEFT JOIN city home ON home.city_id = h.city_city_id
LEFT JOIN city place ON place.city_id = t.city_city_id
GROUP BY ALL
