SELECT ingestion_date, main_cat, count(*) AS row_count, count(DISTINCT nullif(parent_asin, '')) AS product_count,
       max(ingestion_timestamp) AS last_loaded_at
FROM product_catalog
GROUP BY ALL
