-- The feed lines and details that are strict JSON objects. DuckDB alone would let NaN, trailing commas
-- and repeated keys through.
WITH texts AS (SELECT raw AS text FROM product_feed UNION SELECT details FROM product_catalog),
objects AS MATERIALIZED (
    SELECT text FROM texts
    WHERE json_valid(text) AND regexp_matches(text, '^[ \t\r\n]*\{')
      AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]')
)
SELECT text FROM objects
EXCEPT
SELECT text FROM objects, json_tree(text) node GROUP BY text, node.parent, node.key HAVING count(*) > 1
