SELECT config_name, date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS line_count,
       count(*) FILTER (reason = 'not_an_object') AS not_objects,
       count(*) FILTER (reason = 'bad_average_rating') AS bad_ratings,
       count(*) FILTER (reason = 'bad_rating_number') AS bad_counts, count(reason) / count(*) AS reject_share
FROM feed_lines
GROUP BY ALL
