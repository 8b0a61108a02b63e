SELECT reason,
       CASE WHEN reason != 'not_an_object' THEN kind
            WHEN bare = '' THEN 'blank'
            WHEN bare LIKE '<%' THEN 'markup'
            WHEN bare NOT LIKE '{%' THEN 'no_opening_brace'
            WHEN bare NOT LIKE '%}' THEN 'no_closing_brace'
            ELSE 'malformed_inside' END AS cause,
       CASE WHEN kind = 'string' THEN regexp_replace(text, '[0-9]+', '#', 'g') END AS pattern,
       count(*) AS line_count, count(DISTINCT line.config_name) AS config_count, min(line.seq) AS first_seq
FROM (SELECT *, trim(raw, ' ' || chr(9)) AS bare FROM feed_lines WHERE reason IS NOT NULL) line
LEFT JOIN feed_values culprit ON culprit.seq = line.seq AND 'bad_' || field = reason
GROUP BY ALL
