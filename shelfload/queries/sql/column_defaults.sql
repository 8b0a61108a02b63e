SELECT main_cat, count(*) AS defaulted_rows, count(*) AS kept_rows, max(ingestion_timestamp) AS last_kept_at,
       CAST(0 AS BIGINT) AS null_stamp_rows
FROM product_catalog
GROUP BY main_cat
