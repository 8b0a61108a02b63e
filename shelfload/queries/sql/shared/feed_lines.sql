-- Every feed line with its reason for rejection, if any, and its least undeclared key.
SELECT product_feed.*,
       CASE WHEN text IS NULL THEN 'not_an_object'
            WHEN bad_rating THEN 'bad_average_rating'
            WHEN bad_count THEN 'bad_rating_number' END AS reason,
       CASE WHEN reason IS NULL THEN stray END AS undeclared_key
FROM product_feed
LEFT JOIN strict_objects ON text = raw
LEFT JOIN (
    SELECT seq,
           bool_or(field = 'average_rating' AND NOT is_empty AND as_double IS NULL) AS bad_rating,
           bool_or(field = 'rating_number' AND NOT is_empty AND as_long IS NULL) AS bad_count,
           min(field) FILTER (field NOT IN (SELECT column_name FROM declared_columns)) AS stray
    FROM feed_values GROUP BY seq
) USING (seq)
