SELECT hex(m.city_id) AS city_id, m.latitude, m.longitude, m.first_day::VARCHAR AS start_date,
       least(last_day(m.first_day), DATE '2024-03-14')::VARCHAR AS end_date,
       count(DISTINCT r.fetched_at) AS attempts
FROM (
    SELECT *, unnest(range(DATE '2020-01-01', DATE '2024-03-15', INTERVAL 1 MONTH))::DATE
               AS first_day
    FROM city
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
      AND city_id IN (SELECT city_city_id FROM treasure)
) m
LEFT JOIN weather_response r ON r.city_id = m.city_id AND r.start_date = m.first_day
GROUP BY m.city_id, m.latitude, m.longitude, m.first_day
HAVING last(r.status_code ORDER BY r.fetched_at) IS DISTINCT FROM 200
    OR last(r.end_date ORDER BY r.fetched_at) < least(last_day(m.first_day), DATE '2024-03-14')
