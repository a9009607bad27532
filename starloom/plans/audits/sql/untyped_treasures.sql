-- uses: typed_treasures
SELECT hex(id) AS treasure_id, difficulty, terrain, size, visibility,
       concat_ws(',', if(difficulty BETWEEN 0 AND 4, NULL, 'difficulty'),
                      if(terrain BETWEEN 0 AND 4, NULL, 'terrain'),
                      if(size BETWEEN 1 AND 3, NULL, 'size'),
                      if(visibility BETWEEN 0 AND 2, NULL, 'visibility')) AS out_of_range,
       (SELECT count(*) FROM treasure_log WHERE treasure_id = t.id AND log_type = 2) AS lost_finds
FROM (
    SELECT t.id, difficulty, terrain, count(stages_id)::INT AS size, max(visibility) AS visibility
    FROM treasure t
    LEFT JOIN treasure_stages b ON b.treasure_id = t.id
    LEFT JOIN stage s ON s.id = b.stages_id
    GROUP BY ALL
) t
WHERE id NOT IN (SELECT treasure_id FROM typed_treasures)
