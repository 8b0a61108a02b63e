SELECT run_id, batch_no, status, records_read, max_batches
FROM logged LEFT JOIN ingest_runs USING (run_id)
QUALIFY coalesce(max_batches, 0) <= 0
     OR sum(if(ok, 1, 0)) OVER (PARTITION BY run_id ORDER BY batch_no) - if(ok, 1, 0) < max_batches
