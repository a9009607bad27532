-- uses: fact_rows, fact_treasure_found_literal
SELECT date, count(*) FILTER (NOT is_legacy) AS fact_rows,
       count(*) FILTER (is_legacy) AS legacy_rows,
       sum(if(is_legacy, -1, 1))::BIGINT AS difference
FROM (
    SELECT day_sk, false AS is_legacy FROM fact_rows
    UNION ALL
    SELECT day_sk, true FROM fact_treasure_found_literal
)
JOIN dim_day USING (day_sk)
GROUP BY ALL
