WITH marked AS (
    SELECT *, epoch_us(logged_at) - epoch_us(lag(logged_at) OVER (PARTITION BY run_id ORDER BY logged_at)) AS pause
    FROM logged
)
SELECT run_id, min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at, count(*) AS batch_count,
       count(*) FILTER (NOT ok) AS failed_batches, CAST(sum(loaded) AS BIGINT) AS total_records
FROM (SELECT *, count(*) FILTER (pause > 300000000) OVER (PARTITION BY run_id ORDER BY logged_at) AS spell FROM marked)
GROUP BY run_id, spell
