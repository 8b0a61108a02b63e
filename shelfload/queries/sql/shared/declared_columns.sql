SELECT * FROM (VALUES
    ('main_cat', 1, 'string'), ('title', 2, 'string'), ('average_rating', 3, 'double'),
    ('rating_number', 4, 'bigint'), ('features', 5, 'array<string>'), ('description', 6, 'array<string>'),
    ('price', 7, 'string'), ('images', 8, 'array<string>'), ('videos', 9, 'array<string>'),
    ('store', 10, 'string'), ('categories', 11, 'array<string>'), ('details', 12, 'string'),
    ('parent_asin', 13, 'string'), ('bought_together', 14, 'array<string>'), ('subtitle', 15, 'string'),
    ('author', 16, 'string'), ('ingestion_timestamp', 17, 'timestamp'), ('ingestion_date', 18, 'date')
) AS declared(column_name, ordinal, data_type)
