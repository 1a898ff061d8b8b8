SELECT * FROM live_rows
UNION ALL
SELECT table_name, id, label, datetime, department_id, job_id
FROM judged_records WHERE errors IS NULL
