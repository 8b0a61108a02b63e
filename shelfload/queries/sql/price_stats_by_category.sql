WITH products AS (
    SELECT main_cat, price,
           CASE WHEN regexp_full_match(trim(price, ' '), '\$?(\d+|\d{1,3}(,\d{3})+)(\.\d\d?)?')
                THEN CAST(regexp_replace(price, '[$, ]', '', 'g') AS DOUBLE) END AS amount
    FROM product_catalog WHERE parent_asin <> ''
    QUALIFY row_number() OVER (PARTITION BY parent_asin ORDER BY ingestion_timestamp DESC, main_cat DESC, price DESC) = 1
)
SELECT main_cat, count(amount) AS priced, count(price) - count(amount) AS unreadable, count(*) - count(price) AS unpriced,
       min(amount) AS min_price, median(amount) AS median_price, avg(amount) AS mean_price, max(amount) AS max_price
FROM products
GROUP BY main_cat
