-- The rows of each table's last loadable file.
SELECT table_name, id, label, datetime, department_id, job_id, file_id
FROM parsed_lines
WHERE file_id IN (SELECT file_id FROM loadable_files WHERE is_last)
