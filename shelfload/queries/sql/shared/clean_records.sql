SELECT * REPLACE (
    CAST(trunc(rating_number) AS BIGINT) AS rating_number,
    coalesce(features, []) AS features,
    coalesce(description, []) AS description,
    CAST(price AS VARCHAR) AS price,
    coalesce(list_transform(images, lambda image: CAST(to_json(image) AS VARCHAR)), []) AS images,
    coalesce(videos, []) AS videos,
    coalesce(categories, []) AS categories,
    CAST(to_json(details) AS VARCHAR) AS details,
    coalesce(bought_together, []) AS bought_together,
    CASE WHEN len(metadata) > 0 THEN CAST(to_json(metadata) AS VARCHAR) END AS metadata,
    CASE in_stock WHEN true THEN 'True' WHEN false THEN 'False' END AS in_stock
)
FROM product_records
WHERE rating_number IS NULL OR (rating_number >= -pow(2, 63) AND rating_number < pow(2, 63))
