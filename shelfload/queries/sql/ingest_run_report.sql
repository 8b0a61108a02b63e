WITH batches AS (
    SELECT count(*) AS lines, count(reason) AS rejected, count(reason) < count(*) AS ok
    FROM (SELECT reason, (row_number() OVER (ORDER BY seq) - 1) // 10000 AS batch_id FROM feed_lines)
    GROUP BY batch_id
)
SELECT 'shop.catalog.products' AS target, CAST(coalesce(sum(lines) FILTER (ok), 0) AS BIGINT) AS total_records,
       count(*) FILTER (ok) AS total_batches, count(*) FILTER (NOT ok) AS failed_batches,
       CAST(coalesce(sum(lines - rejected), 0) AS BIGINT) AS records_written,
       CAST(coalesce(sum(rejected), 0) AS BIGINT) AS records_rejected,
       CAST(100 AS DOUBLE) AS execution_time, total_records / 100 AS avg_rate
FROM batches
