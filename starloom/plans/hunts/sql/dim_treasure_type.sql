-- uses: typed_treasures
SELECT n + 1 AS treasure_type_sk, (n // 45)::INT AS difficulty, (n // 9 % 5)::INT AS terrain,
       (n // 3 % 3 + 1)::INT AS size, (n % 3)::INT AS visibility,
       (SELECT count(*) FROM typed_treasures t WHERE t.treasure_type_sk = n + 1) AS treasure_count
FROM range(225) AS numbers(n)
