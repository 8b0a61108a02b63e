SELECT * EXCLUDE (seq, fetched_at, lines_seen), seq, fetched_at, lines_seen FROM newest_lines
