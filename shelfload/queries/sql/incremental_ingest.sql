SELECT * EXCLUDE (fetched_at),
       TIMESTAMPTZ '2025-05-01 06:00:00+00' AS ingestion_timestamp, DATE '2025-05-01' AS ingestion_date
FROM clean_feed
