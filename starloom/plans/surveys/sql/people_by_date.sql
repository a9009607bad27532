-- 2023-01-01 was a Sunday.
SELECT date_sk,
       if(dayofweek BETWEEN 0 AND 6, dayname(DATE '2023-01-01' + dayofweek), NULL) AS day_name,
       count(DISTINCT user_sk) AS people_count
FROM survey_response
GROUP BY ALL
