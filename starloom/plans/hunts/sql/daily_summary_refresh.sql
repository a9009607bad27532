-- uses: fact_rows
SELECT date, difficulty, terrain, count(*) AS found_count, sum(duration)::BIGINT AS total_duration,
       date_trunc('month', max(received_at))::DATE AS last_batch
FROM fact_rows
GROUP BY ALL
