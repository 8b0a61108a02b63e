WITH products AS (
    SELECT * FROM product_catalog WHERE parent_asin <> ''
    QUALIFY row_number() OVER (
        PARTITION BY parent_asin ORDER BY ingestion_timestamp DESC, main_cat DESC, rating_number DESC, title DESC
    ) = 1
)
SELECT main_cat,
       CAST(row_number() OVER (PARTITION BY main_cat ORDER BY rating_number DESC, parent_asin) AS INT) AS rank_no,
       parent_asin, title, rating_number
FROM products WHERE rating_number IS NOT NULL
QUALIFY rank_no <= 10
