-- One row per column of each object record, with integers coerced.
SELECT * EXCLUDE (record), field_name LIKE '%id' AS is_integer,
       json_type(record, '$.' || field_name) AS kind,
       json_extract_string(record, '$.' || field_name) AS text,
       CASE WHEN kind = 'BOOLEAN' THEN if(text = 'true', '1', '0')
            WHEN kind = 'VARCHAR'
            THEN nullif(replace(regexp_extract(text, '^\s*([+-]?\d+(_\d+)*)(\.0+)?\s*$', 1), '_', ''), '')
            WHEN try_cast(text AS DOUBLE) % 1 = 0 THEN text END AS digits,
       try_cast(digits AS BIGINT) AS int_value,
       CASE WHEN kind IS NULL THEN 'missing'
            WHEN kind = 'NULL' THEN 'null'
            WHEN NOT is_integer THEN if(kind = 'VARCHAR', NULL, 'string_type')
            WHEN int_value IS NOT NULL THEN NULL
            WHEN digits IS NOT NULL THEN 'int_overflow'
            WHEN kind = 'VARCHAR' THEN 'int_parsing'
            ELSE 'int_type' END AS error
FROM posted_records JOIN table_columns USING (table_name)
WHERE json_type(record) = 'OBJECT'
