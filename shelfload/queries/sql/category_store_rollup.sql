WITH products AS (
    SELECT *, average_rating BETWEEN 1 AND 5 AND rating_number > 0 AS rated FROM product_catalog WHERE parent_asin <> ''
    QUALIFY row_number() OVER (
        PARTITION BY parent_asin
        ORDER BY ingestion_timestamp DESC, main_cat DESC, store DESC, average_rating DESC, rating_number DESC
    ) = 1
)
SELECT CASE grouping(main_cat, store) WHEN 0 THEN 'store' WHEN 1 THEN 'category' ELSE 'all' END AS grain,
       main_cat, store, count(*) AS product_count, count(*) FILTER (rated) AS rated_products,
       TRY_CAST(coalesce(sum(rating_number) FILTER (rated), 0) AS BIGINT) AS rating_total,
       sum(average_rating * rating_number) FILTER (rated) / sum(rating_number) FILTER (rated) AS weighted_rating
FROM products
GROUP BY ROLLUP (main_cat, store)
