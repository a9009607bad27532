-- uses: dim_sales_rep_scd2
SELECT * EXCLUDE (sales_rep_sk) FROM dim_sales_rep_scd2
