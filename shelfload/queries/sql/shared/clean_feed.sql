-- The valid feed lines as typed rows.
SELECT seq, line.fetched_at,
       max(as_text) FILTER (field = 'main_cat') AS main_cat,
       max(as_text) FILTER (field = 'title') AS title,
       max(as_double) FILTER (field = 'average_rating') AS average_rating,
       max(as_long) FILTER (field = 'rating_number') AS rating_number,
       max(as_list) FILTER (field = 'features') AS features,
       max(as_list) FILTER (field = 'description') AS description,
       max(as_text) FILTER (field = 'price') AS price,
       max(as_list) FILTER (field = 'images') AS images,
       max(as_list) FILTER (field = 'videos') AS videos,
       max(as_text) FILTER (field = 'store') AS store,
       max(as_list) FILTER (field = 'categories') AS categories,
       max(as_text) FILTER (field = 'details') AS details,
       max(as_text) FILTER (field = 'parent_asin') AS parent_asin,
       max(as_list) FILTER (field = 'bought_together') AS bought_together,
       max(as_text) FILTER (field = 'subtitle') AS subtitle,
       max(as_text) FILTER (field = 'author') AS author
FROM feed_lines line LEFT JOIN feed_values USING (seq)
WHERE reason IS NULL
GROUP BY seq, line.fetched_at
