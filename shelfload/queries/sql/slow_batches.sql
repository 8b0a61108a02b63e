SELECT run_id, batch_no, status, micros / 1e6 AS duration_s, usual / 1e6 AS median_s
FROM timed_batches
JOIN (SELECT run_id, list(micros ORDER BY micros)[(count(*) + 1) // 2] AS usual FROM timed_batches GROUP BY run_id)
    USING (run_id)
WHERE usual > 0 AND micros > 5 * usual
