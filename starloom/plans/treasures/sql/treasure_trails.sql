WITH RECURSIVE uses AS (
    SELECT DISTINCT * FROM treasure_stages
    WHERE treasure_id IN (SELECT id FROM treasure) AND stages_id IN (SELECT id FROM stage)
), reached(origin, id) AS (
    SELECT id, id FROM treasure
    UNION
    SELECT origin, b.treasure_id
    FROM reached JOIN uses a ON a.treasure_id = id JOIN uses b USING (stages_id)
    WHERE b.treasure_id > origin
)
SELECT *, count(*) OVER (PARTITION BY trail_id) AS trail_size
FROM (SELECT hex(id) AS treasure_id, hex(min(origin)) AS trail_id FROM reached GROUP BY id)
