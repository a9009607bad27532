-- uses: rainy_finds_by_difficulty, finds_by_difficulty_weekday, finds_by_date_parts
-- uses: duration_by_experience, duration_by_rain, stages_by_experience
-- uses: finds_by_address, finds_by_country, finds_by_difficulty
-- uses: finds_by_cache_type, professional_finds_by_visibility
SELECT 'rainy_finds_by_difficulty' AS report, difficulty::VARCHAR AS label, measure, value
FROM rainy_finds_by_difficulty UNPIVOT (value FOR measure IN (avg_caches_searched, found_count))
UNION ALL
SELECT 'finds_by_difficulty_weekday', concat_ws('|', difficulty, weekday), measure, value
FROM finds_by_difficulty_weekday UNPIVOT (value FOR measure IN (total_caches_searched))
UNION ALL
SELECT 'finds_by_date_parts', concat_ws('|', day_of_month, weekday, month_name, season),
       measure, value
FROM finds_by_date_parts UNPIVOT (value FOR measure IN (total_caches_searched))
UNION ALL
SELECT 'duration_by_experience', experience_level, measure, value
FROM duration_by_experience UNPIVOT (value FOR measure IN (average_duration))
UNION ALL
SELECT 'duration_by_rain', rain_category, measure, value
FROM duration_by_rain UNPIVOT (value FOR measure IN (average_duration))
UNION ALL
SELECT 'stages_by_experience', experience_level, measure, value
FROM stages_by_experience
UNPIVOT (value FOR measure IN (average_num_stages, total_stages, found_count))
UNION ALL
SELECT 'finds_by_address', address, measure, value
FROM finds_by_address UNPIVOT (value FOR measure IN (found_count))
UNION ALL
SELECT 'finds_by_country', country, measure, value
FROM finds_by_country UNPIVOT (value FOR measure IN (found_count))
UNION ALL
SELECT 'finds_by_difficulty', difficulty::VARCHAR, measure, value
FROM finds_by_difficulty UNPIVOT (value FOR measure IN (found_count))
UNION ALL
SELECT 'finds_by_cache_type', cache_type, measure, value
FROM finds_by_cache_type UNPIVOT (value FOR measure IN (found_count))
UNION ALL
SELECT 'professional_finds_by_visibility', visibility::VARCHAR, measure, value
FROM professional_finds_by_visibility UNPIVOT (value FOR measure IN (found_count))
