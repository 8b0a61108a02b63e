SELECT batch_id, CAST(row_number() OVER (PARTITION BY batch_id ORDER BY seq) AS INT) AS sample_no, status, seq, raw
FROM batched_lines WHERE status <> 'ok'
QUALIFY sample_no <= 5
