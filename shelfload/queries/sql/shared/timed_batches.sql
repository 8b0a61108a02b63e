SELECT *, epoch_us(logged_at) - epoch_us(lag(logged_at) OVER run) AS micros
FROM logged
WINDOW run AS (PARTITION BY run_id ORDER BY batch_no)
QUALIFY lag(batch_no) OVER run = batch_no - 1
