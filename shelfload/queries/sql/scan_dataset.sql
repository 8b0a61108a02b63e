SELECT config_name, row_number() OVER (PARTITION BY config_name ORDER BY seq) - 1 AS line_no, raw
FROM product_feed WHERE split_name = 'full'
