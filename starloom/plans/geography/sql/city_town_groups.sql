WITH RECURSIVE placed AS (
    SELECT *, lower(trim(city_name, ' ')) AS name
    FROM city WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), links AS (
    SELECT a.city_id AS here, b.city_id AS there
    FROM placed a JOIN placed b USING (country_code, name)
    WHERE 2 * 6371 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
              + cos(radians(a.latitude)) * cos(radians(b.latitude))
              * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) <= 10
), reached(origin, id) AS (
    SELECT city_id, city_id FROM city
    UNION
    SELECT origin, there FROM reached JOIN links ON here = id WHERE there > origin
)
SELECT *, count(*) OVER (PARTITION BY town_id) AS town_size
FROM (SELECT hex(id) AS city_id, hex(min(origin)) AS town_id FROM reached GROUP BY id)
