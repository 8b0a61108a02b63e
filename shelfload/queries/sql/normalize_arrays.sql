SELECT seq, features, description, images, videos, categories, bought_together FROM clean_feed
