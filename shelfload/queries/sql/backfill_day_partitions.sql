WITH reloaded AS (
    SELECT parent_asin, fetched_at AS ingestion_timestamp,
           CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) AS ingestion_date, true AS replaced
    FROM clean_feed WHERE fetched_at IS NOT NULL
)
SELECT ingestion_date, replaced, count(*) AS row_count, count(DISTINCT nullif(parent_asin, '')) AS product_count,
       max(ingestion_timestamp) AS last_loaded_at
FROM (FROM reloaded
      UNION ALL
      SELECT parent_asin, ingestion_timestamp, ingestion_date, false
      FROM product_catalog ANTI JOIN reloaded USING (ingestion_date))
GROUP BY ALL
