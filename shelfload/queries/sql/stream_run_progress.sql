SELECT run_id, target_table, count(*) FILTER (ok) AS ok_batches, count(*) FILTER (NOT ok) AS failed_batches,
       CAST(sum(loaded) AS BIGINT) AS total_records, max(batch_no) AS last_batch_no,
       arg_max(status, batch_no) AS last_status,
       coalesce(max_batches > 0 AND ok_batches >= max_batches, false) AS limit_reached
FROM logged LEFT JOIN ingest_runs USING (run_id)
GROUP BY run_id, target_table, max_batches
