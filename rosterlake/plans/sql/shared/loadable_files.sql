-- The files that load, each with its predecessor in the same table.
SELECT *, lag(file_id) OVER history AS previous_file_id,
       lead(file_id) OVER history IS NULL AS is_last
FROM routed_files
WHERE table_id = table_name
  AND file_id NOT IN (SELECT file_id FROM parsed_lines WHERE error IS NOT NULL)
WINDOW history AS (PARTITION BY table_name ORDER BY uploaded_at, file_id)
