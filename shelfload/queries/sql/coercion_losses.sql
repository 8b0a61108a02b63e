SELECT * FROM (
    SELECT seq, field, config_name,
           CASE WHEN data_type IS NULL THEN 'key_dropped'
                WHEN data_type IN ('timestamp', 'date') THEN 'stamp_replaced'
                WHEN data_type = 'array<string>' AND kind NOT IN ('array', 'null') THEN 'list_discarded'
                WHEN data_type IN ('double', 'bigint') AND kind = 'boolean' THEN 'boolean_as_number'
                WHEN data_type = 'bigint' AND kind = 'number' AND as_double <> trunc(as_double) THEN 'fraction_cut'
           END AS loss
    FROM feed_values JOIN feed_lines USING (seq, config_name) LEFT JOIN declared_columns ON field = column_name
    WHERE reason IS NULL
)
WHERE loss IS NOT NULL
