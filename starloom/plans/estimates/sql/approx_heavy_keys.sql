SELECT kind, hex(key) AS key_id, count(*) AS log_estimate
FROM (
    SELECT 'hunter' AS kind, hunter_id AS key FROM treasure_log
    UNION ALL
    SELECT 'treasure', treasure_id FROM treasure_log
)
WHERE key IS NOT NULL
GROUP BY kind, key
QUALIFY 1000 * count(*) >= sum(count(*)) OVER (PARTITION BY kind)
