-- The treasures that have a type.
SELECT *,
       (45 * difficulty + 9 * terrain + 3 * (size - 1) + visibility + 1)::BIGINT AS treasure_type_sk
FROM (
    SELECT t.id AS treasure_id, t.city_city_id AS city_id, t.difficulty, t.terrain,
           (SELECT count(*) FROM treasure_stages b WHERE b.treasure_id = t.id)::INT AS size,
           (SELECT max(s.visibility)
            FROM treasure_stages b JOIN stage s ON s.id = b.stages_id
            WHERE b.treasure_id = t.id) AS visibility
    FROM treasure t
)
WHERE difficulty BETWEEN 0 AND 4 AND terrain BETWEEN 0 AND 4
  AND size BETWEEN 1 AND 3 AND visibility BETWEEN 0 AND 2
