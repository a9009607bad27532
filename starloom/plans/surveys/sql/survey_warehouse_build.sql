WITH uses AS (
    SELECT 'user' AS dimension, user_sk AS member_sk, [role] AS given, * FROM survey_response
    UNION ALL SELECT 'project', project_sk, [''], * FROM survey_response
    UNION ALL SELECT 'flow', flow_sk, [flow_type], * FROM survey_response
    UNION ALL SELECT 'topic', topic_sk, [title], * FROM survey_response
    UNION ALL SELECT 'location', location_sk, [location, country], * FROM survey_response
    UNION ALL SELECT 'date', date_sk, [year, month, dayofmonth, hoursofday, dayofweek]::VARCHAR[], *
    FROM survey_response
)
SELECT dimension, member_sk,
       array_to_string([coalesce(part, '') FOR part IN kept], '|') AS attributes,
       count(*) AS response_count, coalesce(sum(answers_filled), 0)::BIGINT AS answers_filled,
       coalesce(sum(answers_not_filled), 0)::BIGINT AS answers_not_filled,
       count(*) FILTER (given IS DISTINCT FROM kept) AS conflicts
FROM (
    SELECT *, first(given) OVER (PARTITION BY dimension, member_sk ORDER BY survey_sk DESC) AS kept
    FROM uses
)
GROUP BY dimension, member_sk, kept
