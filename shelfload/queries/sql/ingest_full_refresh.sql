SELECT ingestion_date, main_cat, store, count(*) AS row_count, count(DISTINCT nullif(parent_asin, '')) AS product_count
FROM loaded_feed
GROUP BY ALL
