-- uses: fact_treasure_found, rejected_finds
SELECT log_id, scd_version, treasure_type_sk, day_sk, rain_id, duration FROM fact_treasure_found
UNION ALL BY NAME
SELECT log_id, reason FROM rejected_finds
