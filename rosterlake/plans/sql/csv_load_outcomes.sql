WITH tallies AS (
    SELECT file_id, count(*) AS parsed, count(error) AS bad,
           min(line_no) FILTER (error IS NOT NULL) AS first_bad
    FROM parsed_lines GROUP BY file_id
)
SELECT file_id, table_name,
       CASE WHEN table_name IS NULL THEN 'unknown_file'
            WHEN table_id IS DISTINCT FROM table_name THEN 'wrong_table'
            WHEN bad > 0 THEN 'bad_rows'
            ELSE 'loaded' END AS outcome,
       if(outcome = 'loaded', coalesce(parsed, 0), 0) AS rows_loaded,
       if(outcome = 'bad_rows', bad, NULL) AS bad_lines,
       if(outcome = 'bad_rows', first_bad, NULL) AS first_bad_line
FROM routed_files LEFT JOIN tallies USING (file_id)
