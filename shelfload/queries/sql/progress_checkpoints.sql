SELECT run_id, batch_no, count(*) FILTER (ok) OVER run AS ok_batches,
       count(*) FILTER (NOT ok) OVER run AS failed_batches, CAST(sum(loaded) OVER run AS BIGINT) AS total_records,
       CASE WHEN isfinite(elapsed_s) THEN if(elapsed_s > 0, total_records / elapsed_s, 0) END AS rate
FROM logged JOIN ingest_runs USING (run_id)
WINDOW run AS (PARTITION BY run_id ORDER BY batch_no)
QUALIFY records_read >= batch_size AND ok_batches % 10 = 0
