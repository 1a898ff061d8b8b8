-- The values or the error of each non-blank line of a routed file.
WITH split AS (
    SELECT file_id, line_no, table_name, table_id, uploaded_at,
           regexp_full_match(line || ';', '(("([^"]|"")*"|[^";][^;]*|);)+') AS is_well_quoted,
           [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(line || ';', '("([^"]|"")*"|[^";][^;]*|);', 1)] AS fields,
           CASE WHEN NOT is_well_quoted OR len(fields) <> if(table_name = 'hired_employees', 5, 2)
                THEN 'shape'
                WHEN list_bool_or([NOT regexp_full_match(f, '[+-]?\d+') OR try_cast(f AS BIGINT) IS NULL
                                   FOR f IN [fields[1], fields[4], fields[5]] IF f IS NOT NULL])
                THEN 'integer' END AS error,
           CASE WHEN error IS NULL THEN fields END AS good
    FROM upload_lines JOIN routed_files USING (file_id)
    WHERE table_name IS NOT NULL AND trim(line, ' ') <> ''
)
SELECT file_id, line_no, table_name, try_cast(good[1] AS BIGINT) AS id, good[2] AS label,
       good[3] AS datetime, try_cast(good[4] AS BIGINT) AS department_id,
       try_cast(good[5] AS BIGINT) AS job_id, error, table_id, uploaded_at
FROM split
