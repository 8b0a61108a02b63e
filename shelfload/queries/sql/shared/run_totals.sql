SELECT run_id, target_table,
       CAST(coalesce(sum(loaded), 0) AS BIGINT) AS total_records,
       count(*) FILTER (ok) AS total_batches,
       count(*) FILTER (NOT ok) AS failed_batches,
       CAST(coalesce(sum(records_read - coalesce(logged.records_rejected, 0)) FILTER (ok), 0) AS BIGINT)
           AS records_written,
       CAST(coalesce(sum(logged.records_rejected), 0) AS BIGINT) AS records_rejected
FROM ingest_runs FULL JOIN logged USING (run_id)
GROUP BY ALL
