SELECT *, answers_filled / nullif(answers_filled + answers_not_filled, 0) AS completion_rate
FROM (
    SELECT project_sk, flow_sk, topic_sk,
           count(*) AS response_count, count(DISTINCT user_sk) AS people_count,
           sum(coalesce(answers_filled, 0))::BIGINT AS answers_filled,
           sum(coalesce(answers_not_filled, 0))::BIGINT AS answers_not_filled
    FROM survey_response
    WHERE role = 'PARTICIPANT'
    GROUP BY ALL
)
