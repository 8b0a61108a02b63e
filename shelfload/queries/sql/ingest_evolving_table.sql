WITH records AS (
    SELECT (row_number() OVER (ORDER BY record_id) - 1) // 10 AS batch_id, filled
    FROM product_records LEFT JOIN (
        SELECT record_id, (metadata IS NOT NULL)::INT + (in_stock IS NOT NULL)::INT AS filled FROM clean_records
    ) USING (record_id)
), typed AS (
    SELECT count(*) AS lines, count(filled) AS valid, sum(filled) AS filled,
           if(count(filled) > 0, ['in_stock', 'metadata'], []) AS fields,
           count(sum(filled)) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ok_before
    FROM records GROUP BY batch_id
), extras AS (
    SELECT batch_id, count(as_text) AS filled, list(DISTINCT field) AS fields
    FROM batched_lines JOIN feed_values USING (seq)
    WHERE reason IS NULL AND field NOT IN (SELECT column_name FROM declared_columns) GROUP BY batch_id
), batches AS (
    SELECT 1 AS run_no, lines, valid, filled, fields FROM typed WHERE ok_before < 2
    UNION ALL SELECT 2, lines, valid, filled, fields FROM typed
    UNION ALL SELECT 3, count(*), count(*) - count(reason), any_value(filled), any_value(fields)
              FROM batched_lines LEFT JOIN extras USING (batch_id) GROUP BY batch_id
), first_seen AS (
    SELECT field, min(run_no) AS first_run FROM (SELECT run_no, unnest(fields) AS field FROM batches) GROUP BY field
)
SELECT run_no, count(*) FILTER (valid > 0) AS total_batches, count(*) FILTER (valid = 0) AS failed_batches,
       CAST(coalesce(sum(lines) FILTER (valid > 0), 0) AS BIGINT) AS total_records,
       (SELECT coalesce(list(field ORDER BY field), []) FROM first_seen WHERE first_run = run_no) AS added_fields,
       CAST((SELECT count(*) FROM product_catalog) + coalesce(sum(sum(valid)) OVER so_far, 0) AS BIGINT) AS table_rows,
       CAST(coalesce(sum(sum(filled)) OVER so_far, 0) AS BIGINT) AS undeclared_values
FROM (VALUES (1), (2), (3)) AS runs(run_no) LEFT JOIN batches USING (run_no)
GROUP BY run_no
WINDOW so_far AS (ORDER BY run_no)
