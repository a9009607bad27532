SELECT hoursofday, printf('%02d:00', hoursofday) AS time_of_day, count(*) AS response_count
FROM survey_response
WHERE role = 'PARTICIPANT'
GROUP BY ALL
