SELECT *, CASE WHEN target_table IS NOT NULL
               THEN CAST(sum(records_written) OVER (PARTITION BY target_table) AS BIGINT) END AS target_rows
FROM (
    SELECT config_name, target_table, count(seq) AS records_read,
           count(seq) FILTER (target_table IS NOT NULL AND reason IS NULL) AS records_written,
           count(reason) FILTER (target_table IS NOT NULL) AS records_rejected,
           count(seq) FILTER (target_table IS NULL) AS records_held
    FROM feed_lines FULL JOIN source_configs USING (config_name)
    GROUP BY ALL
)
