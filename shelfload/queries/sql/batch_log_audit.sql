WITH amounts AS (
    SELECT run_id,
           CAST(count(batch_no) = 0 AS BIGINT) AS no_log,
           if(count(batch_size) = 0, count(DISTINCT batch_no), 0) AS unknown_run,
           max(batch_no) + 1 - count(DISTINCT batch_no) FILTER (batch_no >= 0) AS missing_batches,
           count(batch_no) - count(DISTINCT batch_no) AS repeated_lines,
           count(DISTINCT batch_no) FILTER (status = 'ok') - max(max_batches) FILTER (max_batches > 0) AS over_limit
    FROM batch_log FULL JOIN ingest_runs USING (run_id)
    GROUP BY ALL
)
SELECT * FROM (UNPIVOT amounts ON COLUMNS(* EXCLUDE run_id) INTO NAME finding VALUE amount) WHERE amount > 0
