WITH failures AS (
    SELECT *, batch_no - row_number() OVER (PARTITION BY run_id, ok ORDER BY batch_no) AS stretch,
           max(batch_no) FILTER (ok) OVER (PARTITION BY run_id) AS last_success
    FROM logged
    QUALIFY NOT ok
)
SELECT run_id, min(batch_no) AS first_batch_no, max(batch_no) AS last_batch_no,
       CAST(sum(records_read) AS BIGINT) AS records_lost, min(logged_at) AS first_failed_at,
       coalesce(max(last_success) > max(batch_no), false) AS recovered
FROM failures
GROUP BY run_id, stretch
