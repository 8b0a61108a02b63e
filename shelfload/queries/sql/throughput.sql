SELECT run_id, CAST(sum(loaded) AS BIGINT) AS total_records,
       coalesce(max(elapsed_s) FILTER (isfinite(elapsed_s)), 0) AS execution_time,
       if(execution_time > 0, total_records / execution_time, 0) AS avg_rate
FROM logged
GROUP BY run_id
