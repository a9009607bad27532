WITH RECURSIVE moves AS (
    SELECT lag(treasure_id) OVER (PARTITION BY hunter_id ORDER BY log_time, id) AS source,
           treasure_id AS target
    FROM treasure_log
    WHERE log_type = 2 AND hunter_id IS NOT NULL AND log_time IS NOT NULL
      AND treasure_id IN (SELECT id FROM treasure)
    QUALIFY source <> target
), shares AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY source) AS share FROM moves
), scores(iteration, id, score) AS (
    SELECT 0, id, 1 / count(*) OVER () FROM treasure
    UNION ALL
    SELECT iteration + 1, id,
           0.85 * coalesce(received, 0)
           + (0.15 + 0.85 * sum(if(id IN (SELECT source FROM shares), 0, score)) OVER ())
             / count(*) OVER ()
    FROM scores
    LEFT JOIN (
        SELECT target, sum(score * share) AS received
        FROM scores JOIN shares ON source = id
        GROUP BY target
    ) ON target = id
    WHERE iteration < 20
)
SELECT hex(id) AS treasure_id, (SELECT count(*) FROM moves WHERE target = id) AS moves_in, score
FROM scores
WHERE iteration = 20
