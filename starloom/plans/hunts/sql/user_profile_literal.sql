-- uses: user_profile
SELECT user_id, address, inflated AS found_count, first_find,
       CASE WHEN inflated = 0 THEN 'Starter' WHEN inflated <= 3 THEN 'Amateur'
            WHEN inflated <= 10 THEN 'Professional' ELSE 'Pirate' END AS experience_level,
       is_dedicator
FROM (
    SELECT p.*, p.found_count * greatest(u.owned, 1) AS inflated
    FROM user_profile p JOIN user_rows u ON hex(u.id) = p.user_id AND u.is_latest
)
WHERE inflated > 0
