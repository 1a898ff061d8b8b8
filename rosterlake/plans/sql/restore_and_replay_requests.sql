SELECT *, NULL::BIGINT AS request_id FROM live_rows
UNION ALL
SELECT table_name, id, label, datetime, department_id, job_id,
       CASE WHEN received_at > TIMESTAMP '2022-01-15 08:00:00' THEN request_id END
FROM judged_records WHERE errors IS NULL
