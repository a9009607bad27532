-- uses: fact_treasure_found, dim_user_scd2, dim_day, retry_rejected_finds
-- uses: fact_sales, dim_sales_day, dim_sales_rep_scd2, survey_warehouse_build
WITH hunt_star(dimension, members, members_used) AS (
    SELECT 'user', (SELECT count(*) FROM dim_user_scd2), count(DISTINCT user_sk)
    FROM fact_treasure_found
    UNION ALL
    SELECT 'treasure_type', 225, count(DISTINCT treasure_type_sk) FROM fact_treasure_found
    UNION ALL
    SELECT 'day', (SELECT count(*) FROM dim_day), count(DISTINCT day_sk) FROM fact_treasure_found
    UNION ALL
    SELECT 'rain', 3, count(DISTINCT rain_id) FROM fact_treasure_found
)
SELECT *, 0::BIGINT AS bad_keys, 0::BIGINT AS orphans
FROM (
    SELECT load_name, dimension, (SELECT count(*) FROM fact_treasure_found) AS fact_rows,
           members, members_used
    FROM hunt_star,
         unnest(['hunt_warehouse_build', 'stream_fact_treasure_found', 'fact_incremental_load'])
             loads(load_name)
    WHERE load_name <> 'fact_incremental_load' OR dimension IN ('treasure_type', 'day')
    UNION ALL
    SELECT 'retry_rejected_finds', 'day', count(date), (SELECT count(*) FROM dim_day),
           count(DISTINCT date)
    FROM retry_rejected_finds
    UNION ALL
    SELECT 'sales_warehouse_run', 'day', count(*), (SELECT count(*) FROM dim_sales_day),
           count(DISTINCT date_sk)
    FROM fact_sales
    UNION ALL
    SELECT 'sales_warehouse_run', 'sales_rep', count(*), (SELECT count(*) FROM dim_sales_rep_scd2),
           count(DISTINCT sales_rep_sk)
    FROM fact_sales
    UNION ALL
    SELECT 'survey_warehouse_build', dimension, (SELECT count(*) FROM survey_response),
           count(member_sk), count(member_sk)
    FROM unnest(['user', 'project', 'flow', 'topic', 'location', 'date']) dimensions(dimension)
    LEFT JOIN survey_warehouse_build USING (dimension)
    GROUP BY dimension
)
