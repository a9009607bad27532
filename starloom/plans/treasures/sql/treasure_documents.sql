SELECT hex(t.id) AS treasure_id, difficulty, terrain, city_name, k.name AS country_name,
       k.code3 AS country_code, container_size AS stage_container_size,
       description AS stage_description, s.latitude AS stage_latitude,
       s.longitude AS stage_longitude, sequence_number AS stage_sequence_number,
       type AS stage_type, visibility AS stage_visibility
FROM treasure_stages b
JOIN stage s ON s.id = b.stages_id
JOIN treasure t ON t.id = b.treasure_id
JOIN city c ON c.city_id = t.city_city_id
JOIN country k ON k.code = c.country_code
