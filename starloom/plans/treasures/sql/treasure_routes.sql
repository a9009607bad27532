WITH stops AS (
    SELECT treasure_id, s.id AS stage_id, latitude, longitude, row_number() OVER walk AS n,
           lag(latitude) OVER walk AS from_latitude, lag(longitude) OVER walk AS from_longitude
    FROM (SELECT DISTINCT * FROM treasure_stages) JOIN stage s ON s.id = stages_id
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    WINDOW walk AS (PARTITION BY treasure_id ORDER BY sequence_number NULLS LAST, s.id)
)
SELECT hex(t.id) AS treasure_id, count(n) AS stop_count,
       hex(arg_min(stage_id, n)) AS first_stage_id, hex(arg_max(stage_id, n)) AS last_stage_id,
       coalesce(sum(2 * 6371 * asin(sqrt(pow(sin(radians(latitude - from_latitude) / 2), 2)
           + cos(radians(from_latitude)) * cos(radians(latitude))
           * pow(sin(radians(longitude - from_longitude) / 2), 2)))), 0) AS route_km
FROM treasure t LEFT JOIN stops ON stops.treasure_id = t.id
GROUP BY t.id
