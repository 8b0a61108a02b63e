SELECT DISTINCT config_name, split_name, fetched_at, raw FROM product_feed
