-- uses: dim_treasure_type, dim_user_scd2, weather_hours, rejected_finds
SELECT 'dim_day' AS table_name, count(*) AS row_count FROM dim_day
UNION ALL SELECT 'dim_treasure_type', count(*) FROM dim_treasure_type
UNION ALL SELECT 'treasure_type_summary', count(DISTINCT (difficulty, terrain))
          FROM dim_treasure_type
UNION ALL SELECT 'dim_rain', 3
UNION ALL SELECT 'dim_user', count(*) FROM dim_user_scd2
UNION ALL SELECT 'weather_hours', count(*) FROM weather_hours
UNION ALL SELECT 'fact_treasure_found', count(*) FROM fact_rows
UNION ALL SELECT 'rejected_finds', count(*) FROM rejected_finds
