WITH days AS (
    SELECT ingestion_date, count(*) AS checked_rows,
           count(*) FILTER (coalesce(trim(parent_asin, ' '), '') = '') AS missing_code,
           count(*) FILTER (coalesce(trim(title, ' '), '') = '') AS missing_title,
           count(*) FILTER (isnan(average_rating) OR average_rating < 1 OR average_rating > 5) AS rating_off_scale,
           count(*) FILTER (rating_number < 0) AS negative_count,
           count(*) FILTER (ingestion_date <> CAST(make_timestamp(epoch_us(ingestion_timestamp)) AS DATE))
               AS stamp_mismatch,
           count(details) FILTER (details NOT IN (SELECT text FROM strict_objects)) AS details_not_object
    FROM product_catalog
    GROUP BY ingestion_date
)
SELECT ingestion_date, rule_name, checked_rows, failed_rows
FROM (UNPIVOT days ON COLUMNS(* EXCLUDE (ingestion_date, checked_rows)) INTO NAME rule_name VALUE failed_rows)
