WITH products AS (
    SELECT main_cat, details FROM product_catalog WHERE parent_asin <> ''
    QUALIFY row_number() OVER (PARTITION BY parent_asin ORDER BY ingestion_timestamp DESC, main_cat DESC, details DESC) = 1
),
counted AS (
    SELECT main_cat, entry.key AS attribute, if(entry.type = 'VARCHAR', entry.value ->> '$', NULL) AS text, count(*) AS uses
    FROM products, json_each(CASE WHEN json_valid(details) THEN details END) entry
    WHERE details IN (SELECT text FROM strict_objects)
    GROUP BY ALL
)
SELECT main_cat, attribute, CAST(sum(uses) AS BIGINT) AS product_count, count(text) AS text_values,
       first(text ORDER BY uses DESC, text) FILTER (text IS NOT NULL) AS top_value
FROM counted
GROUP BY main_cat, attribute
