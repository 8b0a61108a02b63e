SELECT source_table, source_id, parent_asin, average_rating, rating_number, price, features, categories, details,
       in_stock, discontinued
FROM (SELECT 'product_records' AS source_table, record_id AS source_id, * FROM clean_records
      UNION ALL BY NAME
      SELECT 'flat_listings' AS source_table, listing_id AS source_id, * FROM clean_listings)
