SELECT *, column_name = 'ingestion_date' AS is_partition_key,
       CASE column_name WHEN 'main_cat' THEN 1 WHEN 'store' THEN 2 END AS cluster_rank,
       ordinal > 16 AS has_default, (SELECT count(*) FROM product_catalog) AS table_rows
FROM declared_columns
