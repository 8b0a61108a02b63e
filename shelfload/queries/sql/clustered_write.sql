SELECT ingestion_date, main_cat, store, count(*) AS row_count, true AS contiguous
FROM product_catalog
GROUP BY ingestion_date, main_cat, store
