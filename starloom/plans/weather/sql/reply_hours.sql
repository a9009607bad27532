-- The hourly rows of every distinct reply, marked if it is the first or last to its request.
WITH replies AS (
    SELECT city_id, start_date,
           fetched_at = min(fetched_at) OVER request AS is_first,
           fetched_at = max(fetched_at) OVER request AS is_last,
           if(status_code = 200 AND json_valid(body), body, '{}')::JSON -> '$.hourly' AS hourly
    FROM (SELECT DISTINCT * FROM weather_response)
    WINDOW request AS (PARTITION BY city_id, start_date)
), judged AS (
    SELECT *, coalesce(
        json_type(hourly, ['$.time', '$.temperature_2m', '$.precipitation', '$.weathercode'])
            = ['ARRAY', 'ARRAY', 'ARRAY', 'ARRAY']
        AND ['NULL', 'VARCHAR'] @> json_type(hourly, '$.time[*]')
        AND ['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'] @> json_type(hourly, '$.temperature_2m[*]')
        AND ['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'] @> json_type(hourly, '$.precipitation[*]')
        AND ['NULL', 'BIGINT', 'UBIGINT'] @> json_type(hourly, '$.weathercode[*]'),
        false) AS is_good
    FROM replies
), readings AS (
    SELECT * EXCLUDE (hourly, is_good, n),
           unnest((hourly ->> '$.time[*]')[1:n]) AS time,
           unnest((hourly ->> '$.precipitation[*]')[1:n]) AS millimetres,
           unnest((hourly ->> '$.weathercode[*]')[1:n]) AS code
    FROM (
        SELECT *, list_min(json_array_length(
            hourly, ['$.time', '$.temperature_2m', '$.precipitation', '$.weathercode']))::INT AS n
        FROM judged
        WHERE is_good
    )
)
SELECT city_id, start_date, is_first, is_last,
       try_strptime(time, '%Y-%m-%dT%H:%M') AS observed_at, code::INT AS weather_code,
       if(millimetres::DOUBLE >= 1, 'RAIN', 'NO RAIN') AS weather_type
FROM readings
WHERE strftime(observed_at, '%Y-%m-%dT%H:%M') = time
UNION ALL
SELECT city_id, start_date, is_first, is_last,
       start_date + to_hours(unnest(range(24))), NULL, 'UNKNOWN'
FROM judged
WHERE NOT is_good
