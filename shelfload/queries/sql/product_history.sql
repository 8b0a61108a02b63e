WITH observed AS (
    SELECT parent_asin, ingestion_timestamp AS seen_at, price, store FROM product_catalog WHERE parent_asin <> ''
    QUALIFY row_number() OVER (PARTITION BY parent_asin, ingestion_timestamp ORDER BY price DESC, store DESC) = 1
),
marked AS (
    SELECT *, row_number() OVER product = 1 OR price IS DISTINCT FROM lag(price) OVER product
                                            OR store IS DISTINCT FROM lag(store) OVER product AS opens
    FROM observed WINDOW product AS (PARTITION BY parent_asin ORDER BY seen_at)
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY parent_asin ORDER BY seen_at) AS version_no FROM marked)
SELECT parent_asin, version_no, price, store, min(seen_at) AS valid_from,
       lead(min(seen_at)) OVER (PARTITION BY parent_asin ORDER BY version_no) AS valid_to, count(*) AS observations
FROM numbered
GROUP BY parent_asin, version_no, price, store
