-- uses: engaged_by_location
SELECT country,
       CASE country WHEN 'Old Thulmere' THEN 'Thulmere'
                    WHEN 'Skorvane (Outer Reach)' THEN 'Skorvane'
                    WHEN 'Dravik & Solmeth' THEN 'Veldrania' ELSE country END AS map_name,
       sum(engaged_people)::BIGINT AS engaged_people
FROM engaged_by_location
JOIN (SELECT DISTINCT location, country FROM survey_response) USING (location)
GROUP BY ALL
