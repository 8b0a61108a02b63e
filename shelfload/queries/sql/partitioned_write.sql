SELECT ingestion_date, 'ingestion_date=' || ingestion_date AS folder, count(*) AS row_count
FROM product_catalog
GROUP BY ingestion_date
