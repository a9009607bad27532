-- uses: rain_by_hour
WITH runs AS (
    SELECT *, date_trunc('month', hour_start)::DATE AS month_start,
           hour_start - to_hours(row_number() OVER alike) AS run
    FROM rain_by_hour
    WINDOW alike AS (PARTITION BY city_id, rain_id ORDER BY hour_start)
), spells AS (
    SELECT *, count(*) OVER (PARTITION BY city_id, month_start, rain_id, run) AS length FROM runs
)
SELECT hex(city_id) AS city_id, month_start,
       count(*) FILTER (rain_id < 3) AS known_hours, count(*) FILTER (rain_id = 2) AS rain_hours,
       max(if(rain_id = 2, length, 0)) AS longest_rain_spell
FROM spells
GROUP BY ALL
