SELECT ingestion_date, count(*) AS row_count, count(DISTINCT nullif(parent_asin, '')) AS product_count,
       (count(*) + 99999) // 100000 AS file_count
FROM product_catalog
GROUP BY ingestion_date
