-- uses: fact_rows
SELECT row_number() OVER (ORDER BY date_trunc('month', received_at), log_time, log_id)
           AS treasure_found_id,
       log_id, date_trunc('month', received_at)::DATE AS batch_month,
       day_sk, treasure_type_sk, duration
FROM fact_rows
