-- The ledger of each source in batches of ten, under a strict target.
SELECT config_name, split_name, batch_id, min(seq) AS first_seq, max(seq) AS last_seq,
       count(*) AS records_read, count(reason) AS records_rejected,
       if(count(undeclared_key) = 0, count(*) - count(reason), 0) AS records_written,
       CASE WHEN count(reason) = count(*) THEN 'empty'
            WHEN count(undeclared_key) > 0 THEN 'write_failed'
            ELSE 'ok' END AS status,
       if(count(reason) = count(*), 'The batch has no valid line',
          'Field ' || min(undeclared_key) || ' is not in the table') AS error
FROM (
    SELECT *, (row_number() OVER (PARTITION BY config_name, split_name ORDER BY seq) - 1) // 10 AS batch_id
    FROM feed_lines
)
GROUP BY config_name, split_name, batch_id
