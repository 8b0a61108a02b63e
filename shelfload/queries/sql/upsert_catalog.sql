SELECT * EXCLUDE (seq, fetched_at, lines_seen),
       TIMESTAMPTZ '2025-05-01 06:00:00+00' AS ingestion_timestamp, DATE '2025-05-01' AS ingestion_date,
       if(parent_asin IN (SELECT parent_asin FROM current_rows), 'updated', 'inserted') AS merge_action
FROM newest_lines
UNION ALL
SELECT * EXCLUDE (load_count, first_loaded_at), 'kept' FROM current_rows ANTI JOIN newest_lines USING (parent_asin)
