WITH operations AS (
    SELECT id, label AS name, datetime, department_id, job_id, 'load' AS origin,
           file_id AS origin_id, NULL::TIMESTAMP AS applied_at
    FROM loaded_rows WHERE table_name = 'hired_employees'
    UNION ALL
    SELECT id, name, datetime, department_id, job_id, 'insert', request_id, received_at
    FROM posted_employees
    UNION ALL
    SELECT id, name, datetime, department_id, job_id, 'restore', restore_id, requested_at
    FROM restore_shards JOIN backup_employees USING (object_id)
    WHERE table_name = 'hired_employees' AND existed
)
SELECT * EXCLUDE (applied_at)
FROM operations
WHERE NOT EXISTS (SELECT 1 FROM loadable_files
                  WHERE table_name = 'hired_employees' AND uploaded_at > applied_at)
