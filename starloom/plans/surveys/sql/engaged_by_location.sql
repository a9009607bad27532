SELECT location,
       if(len(words) > 2 AND words[-1] <> '' AND words[-2] <> '',
          words[-2] || ' ' || words[-1], trim(location, ' ')) AS city,
       count(DISTINCT user_sk) AS engaged_people
FROM (SELECT *, string_split(location, ' ') AS words FROM survey_response)
WHERE role = 'PARTICIPANT'
GROUP BY ALL
