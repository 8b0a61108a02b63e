WITH batches AS (
    SELECT count(*) AS lines, count(*) - count(reason) AS valid,
           batch_id // ((count(*) OVER () + 5) // 6) + 1 AS commit_no
    FROM batched_lines GROUP BY batch_id
)
SELECT DISTINCT commit_no, count(*) FILTER (ok) OVER run AS total_batches,
       count(*) FILTER (NOT ok) OVER run AS failed_batches,
       CAST(sum(if(ok, lines, 0)) OVER run AS BIGINT) AS total_records,
       CAST(sum(if(ok, valid, 0)) OVER run AS BIGINT) AS table_rows,
       CAST(10 * commit_no AS DOUBLE) AS elapsed_s, total_records / elapsed_s AS rate
FROM (SELECT *, valid > 0 AND commit_no != 2 AS ok FROM batches)
WINDOW run AS (ORDER BY commit_no)
