-- uses: user_rows
SELECT country_code, country_name,
       (row_number() OVER (PARTITION BY country_code ORDER BY count(*) DESC, u.id))::INT
           AS position,
       hex(u.id) AS user_id, count(*) AS found_count, count(DISTINCT treasure_id) AS treasure_count
FROM user_rows u JOIN treasure_log l ON l.hunter_id = u.id AND l.log_type = 2
WHERE is_latest AND country_code IS NOT NULL
GROUP BY country_code, country_name, u.id
QUALIFY position <= 10
