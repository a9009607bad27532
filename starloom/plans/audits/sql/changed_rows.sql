WITH steps AS (
    SELECT extracted_at, lag(extracted_at) OVER (ORDER BY extracted_at) AS previous_at
    FROM (SELECT DISTINCT extracted_at FROM user_table)
    QUALIFY previous_at IS NOT NULL
), earlier AS (
    SELECT u.* REPLACE (s.extracted_at AS extracted_at)
    FROM user_table u JOIN steps s ON s.previous_at = u.extracted_at
), later AS (
    SELECT * FROM user_table SEMI JOIN steps USING (extracted_at)
), compared AS (
    SELECT hex(id) AS user_id, extracted_at,
           CASE WHEN a.id IS NULL THEN 'inserted' WHEN b.id IS NULL THEN 'deleted'
                ELSE 'changed' END AS change,
           concat_ws(',', if(a.first_name IS DISTINCT FROM b.first_name, 'first_name', NULL),
                          if(a.last_name IS DISTINCT FROM b.last_name, 'last_name', NULL),
                          if(a.number IS DISTINCT FROM b.number, 'number', NULL),
                          if(a.street IS DISTINCT FROM b.street, 'street', NULL),
                          if(a.city_city_id IS DISTINCT FROM b.city_city_id, 'city_city_id', NULL)
           ) AS differing
    FROM earlier a FULL JOIN later b USING (id, extracted_at)
)
SELECT user_id, extracted_at, change, if(change = 'changed', differing, NULL) AS changed_columns
FROM compared
WHERE change <> 'changed' OR differing <> ''
