-- uses: people_by_date
SELECT day_name, if(day_name IN ('Monday', 'Sunday'), day_name, 'Other') AS day_group,
       sum(people_count)::BIGINT AS people_count
FROM people_by_date
GROUP BY ALL
