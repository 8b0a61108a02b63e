SELECT seq, average_rating FROM clean_feed
