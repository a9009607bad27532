SELECT 'unique' AS kind, 'treasure_log' AS table_name, 'id' AS column_name,
       count(*) - count(DISTINCT id) AS violations
FROM treasure_log
UNION ALL
SELECT 'unique', 'sales_order', 'order_id', count(*) - count(DISTINCT order_id) FROM sales_order
UNION ALL
SELECT 'not_null', 'user_table', 'first_name', count(*) - count(first_name) FROM user_table
UNION ALL
SELECT 'not_null', 'user_table', 'last_name', count(*) - count(last_name) FROM user_table
UNION ALL
SELECT 'not_null', 'treasure', 'difficulty', count(*) - count(difficulty) FROM treasure
UNION ALL
SELECT 'not_null', 'treasure', 'terrain', count(*) - count(terrain) FROM treasure
UNION ALL
SELECT 'foreign_key', 'city', 'country_code', count(country_code)
FROM city WHERE country_code NOT IN (SELECT code FROM country)
UNION ALL
SELECT 'foreign_key', 'user_table', 'city_city_id', count(city_city_id)
FROM user_table WHERE city_city_id NOT IN (SELECT city_id FROM city)
UNION ALL
SELECT 'foreign_key', 'treasure', 'city_city_id', count(city_city_id)
FROM treasure WHERE city_city_id NOT IN (SELECT city_id FROM city)
UNION ALL
SELECT 'foreign_key', 'treasure', 'owner_id', count(owner_id)
FROM treasure WHERE owner_id NOT IN (SELECT id FROM user_table)
UNION ALL
SELECT 'foreign_key', 'treasure_log', 'hunter_id', count(hunter_id)
FROM treasure_log WHERE hunter_id NOT IN (SELECT id FROM user_table)
UNION ALL
SELECT 'foreign_key', 'treasure_log', 'treasure_id', count(treasure_id)
FROM treasure_log WHERE treasure_id NOT IN (SELECT id FROM treasure)
UNION ALL
SELECT 'foreign_key', 'treasure_stages', 'treasure_id', count(treasure_id)
FROM treasure_stages WHERE treasure_id NOT IN (SELECT id FROM treasure)
UNION ALL
SELECT 'foreign_key', 'treasure_stages', 'stages_id', count(stages_id)
FROM treasure_stages WHERE stages_id NOT IN (SELECT id FROM stage)
