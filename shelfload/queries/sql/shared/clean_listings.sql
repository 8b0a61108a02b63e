WITH trimmed AS (
    SELECT *, regexp_extract(average_rating,
                  '(?i)^[\s\v]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity))[\s\v]*$', 1) AS rating,
              regexp_extract(rating_number, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS votes
    FROM flat_listings
)
SELECT listing_id, parent_asin, title, main_cat, store,
       TRY_CAST(rating AS DOUBLE) AS average_rating, TRY_CAST(votes AS BIGINT) AS rating_number, price,
       CAST([] AS VARCHAR[]) AS features, CAST(NULL AS VARCHAR[]) AS categories, details,
       CASE discontinued WHEN true THEN 'True' WHEN false THEN 'False' END AS discontinued
FROM trimmed
WHERE (trimmed.average_rating IS NULL OR rating <> '')
  AND (trimmed.rating_number IS NULL OR TRY_CAST(votes AS BIGINT) IS NOT NULL)
