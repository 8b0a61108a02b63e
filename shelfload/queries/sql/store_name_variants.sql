SELECT *, count(*) OVER (PARTITION BY store_key) AS spellings,
       first_value(store) OVER (PARTITION BY store_key ORDER BY row_count DESC, store) AS main_spelling
FROM (
    SELECT store, lower(trim(regexp_replace(store, '[ \t\n\r\x{A0}]+', ' ', 'g'), ' ')) AS store_key,
           count(*) AS row_count
    FROM product_catalog GROUP BY store
)
WHERE store_key <> ''
