WITH responses AS (
    SELECT user_sk, date_sk,
           first(role) OVER (PARTITION BY user_sk ORDER BY survey_sk DESC) = 'PARTICIPANT' AS takes_part,
           first(title) OVER (PARTITION BY topic_sk ORDER BY survey_sk DESC) AS title,
           first(location) OVER of_location AS location,
           first(country) OVER of_location AS country,
           first(hoursofday) OVER of_date AS hour,
           first(dayofweek) OVER of_date AS weekday
    FROM survey_response
    WINDOW of_location AS (PARTITION BY location_sk ORDER BY survey_sk DESC),
           of_date AS (PARTITION BY date_sk ORDER BY survey_sk DESC)
), dates AS (
    -- 2023-01-01 was a Sunday.
    SELECT date_sk, if(weekday BETWEEN 0 AND 6, dayname(DATE '2023-01-01' + weekday), '') AS day,
           count(DISTINCT user_sk) AS people
    FROM responses
    GROUP BY ALL
), locations AS (
    SELECT location, string_split(location, ' ') AS words, count(DISTINCT user_sk) AS people
    FROM responses
    WHERE takes_part
    GROUP BY ALL
)
SELECT 'people_by_date' AS report, concat(date_sk, '|', day) AS label, people AS value FROM dates
UNION ALL
SELECT 'engaged_by_location',
       concat(location, '|', if(len(words) > 2 AND words[-1] <> '' AND words[-2] <> '',
                                words[-2] || ' ' || words[-1], trim(location, ' '))),
       people
FROM locations
UNION ALL
SELECT 'responses_by_topic',
       concat(title, '|', if(
           title IN ('Safer cycle lanes', 'Greener night buses', 'Quieter school yards'),
           title, 'Other')),
       count(*)
FROM responses WHERE takes_part GROUP BY title
UNION ALL
SELECT 'responses_by_hour', concat(hour, '|', printf('%02d:00', hour)), count(*)
FROM responses WHERE takes_part GROUP BY hour
UNION ALL
SELECT DISTINCT 'survey_hours', concat(date_sk, '|', hour), NULL::BIGINT FROM responses
UNION ALL
SELECT 'sheet_people_by_country',
       concat(country, '|', CASE country WHEN 'Old Thulmere' THEN 'Thulmere'
                                         WHEN 'Skorvane (Outer Reach)' THEN 'Skorvane'
                                         WHEN 'Dravik & Solmeth' THEN 'Veldrania' ELSE country END),
       sum(people)::BIGINT
FROM locations JOIN (SELECT DISTINCT location, country FROM responses) USING (location)
GROUP BY country
UNION ALL
SELECT 'sheet_people_by_weekday', concat(day, '|', if(day IN ('Monday', 'Sunday'), day, 'Other')),
       sum(people)::BIGINT
FROM dates GROUP BY day
