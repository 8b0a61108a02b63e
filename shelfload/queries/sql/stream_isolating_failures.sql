SELECT seq, coalesce(reason, 'written') AS outcome, parent_asin FROM feed_lines LEFT JOIN clean_feed USING (seq)
