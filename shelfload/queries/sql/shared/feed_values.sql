-- Each top-level value of each object in the feed, with what the four cleaning rules make of it.
WITH entries AS (
    SELECT seq, config_name, fetched_at, entry.key AS field, entry.value AS value, entry.value ->> '$' AS text,
           trim(text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS bare,
           CASE WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN entry.type = 'VARCHAR' THEN 'string'
                ELSE lower(entry.type) END AS kind
    FROM (SELECT * FROM product_feed WHERE raw IN (SELECT text FROM strict_objects)),
         json_each(CASE WHEN json_valid(raw) THEN raw END) entry
)
SELECT seq, config_name, fetched_at, field, kind, text,
       kind = 'null' OR (kind IN ('array', 'object') AND text IN ('[]', '{}')) AS is_empty,
       CASE WHEN is_empty THEN NULL
            WHEN kind = 'boolean' THEN if(text = 'true', 'True', 'False')
            ELSE text END AS as_text,
       CASE WHEN kind = 'array' THEN value ->> '$[*]' ELSE [] END AS as_list,
       CASE WHEN kind = 'boolean' THEN if(text = 'true', 1, 0)
            WHEN regexp_full_match(bare, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)')
                THEN TRY_CAST(bare AS DOUBLE) END AS as_double,
       CASE WHEN kind = 'boolean' THEN if(text = 'true', 1, 0)
            WHEN regexp_full_match(bare, '[+-]?\d+') THEN TRY_CAST(bare AS BIGINT)
            WHEN kind = 'number' THEN TRY_CAST(trunc(TRY_CAST(bare AS DOUBLE)) AS BIGINT) END AS as_long
FROM entries
