SELECT main_cat, entry.key AS field, count(*) FILTER (entry.type = 'NULL') AS null_rows,
       count(*) FILTER (CAST(entry.value AS VARCHAR) IN ('""', '[]')) AS empty_rows,
       count(*) - null_rows - empty_rows AS filled_rows, filled_rows / count(*) AS filled_share
FROM (SELECT main_cat, to_json(product_catalog) AS whole FROM product_catalog), json_each(whole) entry
WHERE entry.key NOT IN ('ingestion_timestamp', 'ingestion_date')
GROUP BY main_cat, entry.key
