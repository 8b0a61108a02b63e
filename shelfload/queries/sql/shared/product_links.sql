SELECT DISTINCT source, target
FROM (SELECT parent_asin AS source, unnest(bought_together) AS target FROM product_catalog)
WHERE source <> '' AND target <> '' AND source <> target
