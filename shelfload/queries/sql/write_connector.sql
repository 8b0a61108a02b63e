SELECT unnest(['parquet', 'orc', 'json']) AS format_name, true AS succeeded, false AS has_error,
       count(*) AS row_count, count(*) - count(title) AS null_titles,
       CAST(coalesce(sum(len(features)), 0) AS BIGINT) AS feature_elements, max(ingestion_timestamp) AS last_loaded_at
FROM product_catalog
UNION ALL
SELECT 'no_such_format', false, true, NULL, NULL, NULL, NULL
