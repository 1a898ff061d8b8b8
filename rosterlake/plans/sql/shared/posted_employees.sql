-- The valid employee records.
SELECT id, label AS name, datetime, department_id, job_id,
       received_at, request_id, list_name, record_no, caller
FROM judged_records
WHERE errors IS NULL AND table_name = 'hired_employees'
