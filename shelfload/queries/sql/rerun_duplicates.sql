SELECT ingestion_date, main_cat, CAST(sum(copies) AS BIGINT) AS rows_before, count(*) AS rows_after,
       rows_before - rows_after AS rows_removed, max(first_at) AS last_kept_at
FROM (SELECT * EXCLUDE (ingestion_timestamp), count(*) AS copies, min(ingestion_timestamp) AS first_at
      FROM product_catalog GROUP BY ALL)
GROUP BY ingestion_date, main_cat
