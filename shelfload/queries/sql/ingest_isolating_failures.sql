SELECT batch_id, min(seq) AS first_seq, count(*) AS records_read, count(reason) AS records_rejected,
       if(status = 'ok', count(*) - count(reason), 0) AS records_written, status
FROM batched_lines
GROUP BY batch_id, status
