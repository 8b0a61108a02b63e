SELECT * FROM loaded_feed
