-- uses: popular_cities, reply_hours
WITH requests AS (
    SELECT city_name AS city, unhex(city_id) AS city_id,
           unnest(range(DATE '2020-01-01', DATE '2024-03-15', INTERVAL 1 MONTH))::DATE AS start_date
    FROM popular_cities
), answered AS (
    SELECT city, city_id, observed_at, weather_code, weather_type
    FROM requests JOIN reply_hours USING (city_id, start_date)
    WHERE is_last
    UNION ALL
    SELECT city, city_id, start_date + to_hours(unnest(range(24))), NULL, 'UNKNOWN'
    FROM requests ANTI JOIN weather_response USING (city_id, start_date)
)
SELECT row_number() OVER (ORDER BY city_id, observed_at, weather_code NULLS FIRST, weather_type)
           AS id,
       city, hex(city_id) AS city_id, observed_at, day(observed_at)::INT AS day,
       hour(observed_at)::INT AS hour, weather_code, weather_type
FROM answered
