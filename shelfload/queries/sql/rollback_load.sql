SELECT ingestion_date, count(*) FILTER (undone) AS rows_removed, count(*) FILTER (NOT undone) AS row_count,
       count(DISTINCT nullif(parent_asin, '')) FILTER (NOT undone) AS product_count,
       max(ingestion_timestamp) FILTER (NOT undone) AS last_loaded_at
FROM (
    SELECT *, ingestion_timestamp >= TIMESTAMPTZ '2025-03-20 12:00:00+00'
              AND ingestion_timestamp < TIMESTAMPTZ '2025-03-22 00:00:00+00' AS undone
    FROM product_catalog
)
GROUP BY ingestion_date
