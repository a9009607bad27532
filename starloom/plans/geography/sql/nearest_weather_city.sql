WITH placed AS (
    SELECT * FROM city WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), near AS (
    SELECT c.city_id, w.city_id AS weather_city_id,
           2 * 6371 * asin(sqrt(pow(sin(radians(w.latitude - c.latitude) / 2), 2)
               + cos(radians(c.latitude)) * cos(radians(w.latitude))
               * pow(sin(radians(w.longitude - c.longitude) / 2), 2))) AS distance_km
    FROM placed c JOIN placed w ON w.latitude BETWEEN c.latitude - 0.25 AND c.latitude + 0.25
    WHERE w.city_id IN (SELECT city_id FROM weather_response WHERE status_code = 200)
      AND distance_km <= 25
    QUALIFY row_number() OVER (PARTITION BY c.city_id ORDER BY round(distance_km, 9), w.city_id) = 1
)
SELECT hex(city_id) AS city_id, hex(weather_city_id) AS weather_city_id, distance_km
FROM placed LEFT JOIN near USING (city_id)
