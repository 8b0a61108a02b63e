SELECT main_cat, store, count(*) AS row_estimate, (SELECT count(*) FROM product_catalog) AS table_rows
FROM product_catalog
GROUP BY main_cat, store
HAVING 200 * count(*) >= (SELECT count(*) FROM product_catalog)
