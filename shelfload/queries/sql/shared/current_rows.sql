-- Lists are compared with each element prefixed, because DuckDB would rank a null element highest.
SELECT *, count(*) OVER product AS load_count, min(ingestion_timestamp) OVER product AS first_loaded_at
FROM product_catalog WHERE parent_asin <> ''
WINDOW product AS (PARTITION BY parent_asin)
QUALIFY row_number() OVER (
    PARTITION BY parent_asin
    ORDER BY ingestion_timestamp DESC, main_cat DESC, title DESC, average_rating DESC, rating_number DESC,
             [coalesce('+' || x, '') FOR x IN features] DESC, [coalesce('+' || x, '') FOR x IN description] DESC,
             price DESC, [coalesce('+' || x, '') FOR x IN images] DESC, [coalesce('+' || x, '') FOR x IN videos] DESC,
             store DESC, [coalesce('+' || x, '') FOR x IN categories] DESC, details DESC,
             [coalesce('+' || x, '') FOR x IN bought_together] DESC, subtitle DESC, author DESC, ingestion_date DESC
) = 1
