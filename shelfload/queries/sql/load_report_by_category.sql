SELECT main_cat, count(*) AS row_count, count(average_rating) AS rated_rows,
       TRY_CAST(coalesce(sum(rating_number), 0) AS BIGINT) AS rating_number_sum,
       CAST(coalesce(sum(len(features)), 0) AS BIGINT) AS feature_elements, count(details) AS detail_rows
FROM clean_feed
GROUP BY main_cat
