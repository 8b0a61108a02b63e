SELECT *, count(*) OVER (PARTITION BY parent_asin) AS lines_seen
FROM clean_feed WHERE parent_asin <> ''
QUALIFY row_number() OVER (PARTITION BY parent_asin ORDER BY fetched_at DESC NULLS LAST, seq DESC) = 1
