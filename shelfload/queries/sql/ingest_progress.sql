WITH batches AS (
    SELECT batch_id AS batch_no, count(*) AS lines, count(reason) < count(*) AS ok,
           batch_id // ((count(*) OVER () + 1) // 2) AS commits_before
    FROM batched_lines GROUP BY batch_id
)
SELECT batch_no, count(*) FILTER (ok) OVER run AS ok_batches, count(*) FILTER (NOT ok) OVER run AS failed_batches,
       CAST(sum(if(ok, lines, 0)) OVER run AS BIGINT) AS total_records,
       total_records / (10 * (commits_before + cume_dist() OVER (PARTITION BY commits_before ORDER BY batch_no))) AS rate
FROM batches
WINDOW run AS (ORDER BY batch_no)
QUALIFY lines = 10 AND ok_batches % 10 = 0
