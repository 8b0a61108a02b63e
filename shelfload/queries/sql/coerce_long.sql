SELECT seq, rating_number FROM clean_feed
