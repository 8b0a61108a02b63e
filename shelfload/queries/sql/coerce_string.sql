SELECT seq, main_cat, title, price, store, details, parent_asin, subtitle, author FROM clean_feed
