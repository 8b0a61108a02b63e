SELECT ingestion_date, main_cat, count(*) AS row_count, count(DISTINCT nullif(parent_asin, '')) AS product_count,
       max(ingestion_timestamp) AS last_loaded_at
FROM (FROM product_catalog UNION ALL FROM loaded_feed
      UNION ALL SELECT * REPLACE (TIMESTAMPTZ '2025-05-01 18:00:00+00' AS ingestion_timestamp) FROM loaded_feed)
GROUP BY ALL
