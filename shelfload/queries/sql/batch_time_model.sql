SELECT target_table, count(*) AS batch_count,
       CASE WHEN count(DISTINCT records_read) > 1 THEN regr_intercept(micros / 1e6, records_read) END AS overhead_s,
       CASE WHEN count(DISTINCT records_read) > 1 THEN regr_slope(micros / 1e6, records_read) END AS seconds_per_record,
       overhead_s + 10000 * seconds_per_record AS default_batch_s
FROM timed_batches JOIN ingest_runs USING (run_id)
WHERE ok
GROUP BY target_table
