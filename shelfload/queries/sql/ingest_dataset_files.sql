WITH batches AS (
    SELECT config_name, split_name, count(*) AS lines, count(reason) AS rejected, count(reason) < count(*) AS ok
    FROM (
        SELECT *, (row_number() OVER (PARTITION BY config_name, split_name ORDER BY seq) - 1) // 10000 AS batch_id
        FROM feed_lines
    )
    GROUP BY config_name, split_name, batch_id
)
SELECT config_name, split_name, CAST(sum(if(ok, lines, 0)) AS BIGINT) AS total_records,
       count(*) FILTER (ok) AS total_batches, count(*) FILTER (NOT ok) AS failed_batches,
       CAST(sum(lines - rejected) AS BIGINT) AS records_written, CAST(sum(rejected) AS BIGINT) AS records_rejected
FROM batches
GROUP BY config_name, split_name
