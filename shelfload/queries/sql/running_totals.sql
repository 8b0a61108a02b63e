SELECT run_id, batch_no, count(*) OVER run AS success_no, records_read,
       CAST(sum(records_read) OVER run AS BIGINT) AS total_so_far
FROM logged WHERE ok
WINDOW run AS (PARTITION BY run_id ORDER BY batch_no)
