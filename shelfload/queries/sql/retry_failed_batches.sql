SELECT seq, batch_id, status AS first_status, coalesce(reason, 'recovered') AS outcome, parent_asin
FROM batched_lines LEFT JOIN clean_feed USING (seq)
WHERE status <> 'ok'
