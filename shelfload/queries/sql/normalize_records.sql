SELECT * EXCLUDE (fetched_at) FROM clean_feed
