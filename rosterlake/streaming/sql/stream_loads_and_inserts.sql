SELECT * EXCLUDE (file_id), 'load' AS origin, file_id AS origin_id FROM loaded_rows
UNION ALL
SELECT table_name, id, label, datetime, department_id, job_id, 'insert', request_id
FROM judged_records
LEFT JOIN (SELECT table_name, uploaded_at FROM loadable_files WHERE is_last) USING (table_name)
WHERE errors IS NULL AND (received_at < uploaded_at) IS NOT TRUE
