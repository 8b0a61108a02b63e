SELECT config_name, split_name, batch_id, last_seq, records_read, records_written, status
FROM source_batches
QUALIFY count(*) FILTER (status = 'ok') OVER (
    PARTITION BY config_name, split_name ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
) < 2
