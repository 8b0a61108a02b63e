-- The whole feed in batches of ten, each line with its batch's status under a strict target.
SELECT *,
       CASE WHEN bool_and(reason IS NOT NULL) OVER batch THEN 'empty'
            WHEN count(undeclared_key) OVER batch > 0 THEN 'write_failed'
            ELSE 'ok' END AS status
FROM (SELECT *, (row_number() OVER (ORDER BY seq) - 1) // 10 AS batch_id FROM feed_lines)
WINDOW batch AS (PARTITION BY batch_id)
