WITH busiest AS (
    SELECT main_cat, store FROM product_catalog WHERE main_cat IS NOT NULL AND store IS NOT NULL
    GROUP BY main_cat, store ORDER BY count(*) DESC, main_cat, store LIMIT 1
)
SELECT main_cat, store, parent_asin, title, price, rating_number, ingestion_timestamp, ingestion_date
FROM product_catalog JOIN busiest USING (main_cat, store)
WHERE ingestion_date > (SELECT max(ingestion_date) - 7 FROM product_catalog)
