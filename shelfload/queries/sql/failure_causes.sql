SELECT target_table, status,
       nullif(regexp_replace(
           translate(trim(split_part(error, chr(10), 1), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[0-9]+', '#', 'g'), '') AS cause,
       count(*) AS batch_count, count(DISTINCT run_id) AS run_count,
       CAST(sum(records_read) AS BIGINT) AS records_lost, max(logged_at) AS last_seen_at
FROM logged LEFT JOIN ingest_runs USING (run_id)
WHERE NOT ok
GROUP BY ALL
