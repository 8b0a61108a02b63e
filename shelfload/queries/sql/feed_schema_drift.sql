WITH objects AS (
    SELECT seq, config_name, CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) AS fetch_day
    FROM product_feed WHERE fetched_at IS NOT NULL AND raw IN (SELECT text FROM strict_objects)
),
days AS (SELECT config_name, fetch_day, count(*) AS lines FROM objects GROUP BY ALL),
seen AS (
    SELECT config_name, fetch_day, field, count(*) AS with_key
    FROM objects JOIN feed_values USING (seq, config_name) GROUP BY ALL
),
shares AS (
    SELECT config_name, fetch_day, field, coalesce(with_key, 0) / lines AS line_share
    FROM days JOIN (SELECT DISTINCT config_name, field FROM seen) USING (config_name)
    LEFT JOIN seen USING (config_name, fetch_day, field)
)
SELECT config_name, fetch_day, field, lag(fetch_day) OVER history AS previous_day,
       if(line_share > 0.5, 'appeared', 'vanished') AS drift, line_share, lag(line_share) OVER history AS previous_share
FROM shares
WINDOW history AS (PARTITION BY config_name, field ORDER BY fetch_day)
QUALIFY (line_share > 0.5) <> (previous_share > 0.5)
