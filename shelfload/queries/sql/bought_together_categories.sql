WITH products AS (
    SELECT parent_asin AS code, main_cat FROM product_catalog
    QUALIFY row_number() OVER (PARTITION BY parent_asin ORDER BY ingestion_timestamp DESC, main_cat DESC) = 1
)
SELECT lister.main_cat AS from_cat, listed.main_cat AS to_cat, listed.code IS NOT NULL AS target_known,
       count(*) AS link_count, count(back.source) AS mutual_links
FROM product_links link
JOIN products lister ON lister.code = link.source
LEFT JOIN products listed ON listed.code = link.target
LEFT JOIN product_links back ON back.source = link.target AND back.target = link.source
GROUP BY ALL
