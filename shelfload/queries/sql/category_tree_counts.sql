WITH paths AS (
    SELECT parent_asin, [name FOR name IN categories IF name <> ''] AS path FROM product_catalog WHERE parent_asin <> ''
)
SELECT CAST(depth AS INT) AS depth, array_to_string(path[1:depth], ' > ') AS node_path,
       count(DISTINCT parent_asin) AS product_count,
       count(DISTINCT parent_asin) FILTER (depth = len(path)) AS ending_products
FROM (SELECT *, unnest(generate_series(1, len(path))) AS depth FROM paths)
GROUP BY ALL
