SELECT title,
       if(title IN ('Safer cycle lanes', 'Greener night buses', 'Quieter school yards'),
          title, 'Other') AS title_group,
       count(*) AS response_count
FROM survey_response
WHERE role = 'PARTICIPANT'
GROUP BY ALL
