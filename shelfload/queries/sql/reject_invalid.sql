SELECT seq, raw, reason FROM feed_lines WHERE reason IS NOT NULL
