WITH stored AS (
    SELECT * FROM product_catalog WHERE parent_asin <> ''
    QUALIFY row_number() OVER (
        PARTITION BY parent_asin
        ORDER BY ingestion_timestamp DESC, price DESC, rating_number DESC, store DESC, title DESC
    ) = 1
),
compared AS (
    SELECT parent_asin, seq, ingestion_timestamp IS NOT NULL AS was_stored,
           concat_ws(',', if(stored.price IS DISTINCT FROM line.price, 'price', NULL),
                          if(stored.rating_number IS DISTINCT FROM line.rating_number, 'rating_number', NULL),
                          if(stored.store IS DISTINCT FROM line.store, 'store', NULL),
                          if(stored.title IS DISTINCT FROM line.title, 'title', NULL)) AS differing
    FROM stored FULL JOIN newest_lines line USING (parent_asin)
)
SELECT parent_asin,
       CASE WHEN NOT was_stored THEN 'new' WHEN seq IS NULL THEN 'missing'
            WHEN differing = '' THEN 'same' ELSE 'changed' END AS change_kind,
       if(change_kind = 'changed', differing, NULL) AS changed_fields, seq
FROM compared
