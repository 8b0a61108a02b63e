SELECT field, count(as_text) AS filled_rows,
       (SELECT count(*) FROM feed_lines WHERE reason IS NULL) - count(as_text) AS null_rows,
       min(as_text) AS min_value, max(as_text) AS max_value
FROM feed_values JOIN feed_lines USING (seq)
WHERE reason IS NULL AND field NOT IN (SELECT column_name FROM declared_columns)
GROUP BY field
