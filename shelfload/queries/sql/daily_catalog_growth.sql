WITH calendar AS (
    SELECT CAST(unnest(generate_series(min(ingestion_date), max(ingestion_date), INTERVAL 1 DAY)) AS DATE)
        AS ingestion_date
    FROM product_catalog
),
loads AS (
    SELECT ingestion_date, nullif(parent_asin, '') AS code, min(ingestion_date) OVER (PARTITION BY parent_asin) AS first_day
    FROM product_catalog
)
SELECT *, CAST(sum(new_products) OVER (ORDER BY ingestion_date) AS BIGINT) AS total_products
FROM (
    SELECT ingestion_date, count(first_day) AS rows_loaded, count(DISTINCT code) AS products_loaded,
           count(DISTINCT code) FILTER (first_day = ingestion_date) AS new_products
    FROM calendar LEFT JOIN loads USING (ingestion_date)
    GROUP BY ingestion_date
)
