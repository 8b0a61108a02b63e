SELECT *, line_no // 10000 AS batch_id, count(*) OVER (PARTITION BY line_no // 10000) AS batch_lines
FROM (SELECT seq, row_number() OVER (ORDER BY seq) - 1 AS line_no FROM product_feed)
