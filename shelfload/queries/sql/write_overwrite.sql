SELECT ingestion_date, count(*) AS row_count, count(DISTINCT nullif(parent_asin, '')) AS product_count,
       max(ingestion_timestamp) AS last_loaded_at
FROM current_rows
GROUP BY ALL
