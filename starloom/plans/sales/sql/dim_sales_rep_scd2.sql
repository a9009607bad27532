SELECT row_number() OVER (ORDER BY extracted_at, sales_rep_id) AS sales_rep_sk,
       sales_rep_id, name, office, extracted_at AS scd_start,
       coalesce(lead(extracted_at) OVER w, TIMESTAMP '2040-01-01') AS scd_end,
       (row_number() OVER w)::INT AS scd_version, lead(extracted_at) OVER w IS NULL AS scd_active
FROM (
    SELECT * FROM sales_rep
    WINDOW earlier AS (PARTITION BY sales_rep_id ORDER BY extracted_at)
    QUALIFY row_number() OVER earlier = 1 OR office IS DISTINCT FROM lag(office) OVER earlier
)
WINDOW w AS (PARTITION BY sales_rep_id ORDER BY extracted_at)
