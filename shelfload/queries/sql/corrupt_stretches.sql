SELECT config_name, split_name, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS line_count,
       count(*) FILTER (reason = 'not_an_object') AS not_object_lines
FROM (
    SELECT *, count(*) FILTER (reason IS NULL) OVER (PARTITION BY config_name, split_name ORDER BY seq) AS stretch
    FROM feed_lines
)
WHERE reason IS NOT NULL
GROUP BY config_name, split_name, stretch
HAVING count(*) >= 10
