WITH finds AS (
    SELECT hunter_id, log_time,
           date_trunc('month', min(log_time) OVER (PARTITION BY hunter_id))::DATE AS cohort_month
    FROM treasure_log
    WHERE log_type = 2 AND hunter_id IS NOT NULL AND log_time IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT hunter_id) AS cohort_size FROM finds GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, log_time)::INT AS months_since,
       count(DISTINCT hunter_id) AS active_hunters, cohort_size,
       active_hunters / cohort_size AS retention
FROM finds JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
