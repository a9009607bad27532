-- Every row of every user extract, with the user's home and whether they own a treasure.
SELECT u.*, c.city_name, k.code AS country_code, k.name AS country_name,
       concat(u.number, ' ', u.street, ' ', c.city_name, ' ', k.name) AS address,
       (SELECT count(*) FROM treasure t WHERE t.owner_id = u.id) AS owned,
       u.extracted_at = max(u.extracted_at) OVER (PARTITION BY u.id) AS is_latest
FROM user_table u
LEFT JOIN city c ON c.city_id = u.city_city_id
LEFT JOIN country k ON k.code = c.country_code
