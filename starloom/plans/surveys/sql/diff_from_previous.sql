SELECT *, answers_filled - lag(answers_filled)
              OVER (PARTITION BY project_sk ORDER BY year, month, dayofmonth) AS difference
FROM (
    SELECT project_sk, year, month, dayofmonth,
           sum(coalesce(answers_filled, 0))::BIGINT AS answers_filled
    FROM survey_response
    WHERE year IS NOT NULL AND month IS NOT NULL AND dayofmonth IS NOT NULL
    GROUP BY ALL
)
