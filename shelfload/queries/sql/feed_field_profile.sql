SELECT config_name, field, kind, count(*) AS line_count, min(seq) AS first_seq,
       field IN (SELECT column_name FROM declared_columns) AS declared
FROM feed_values
GROUP BY config_name, field, kind
