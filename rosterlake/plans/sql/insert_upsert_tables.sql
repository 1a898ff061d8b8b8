WITH winners AS (
    SELECT table_name, id, label, datetime, department_id, job_id
    FROM judged_records
    WHERE errors IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY table_name, id
        ORDER BY received_at DESC, request_id DESC, list_name DESC, record_no DESC) = 1
)
SELECT *, 'updated' AS action FROM winners SEMI JOIN live_rows USING (table_name, id)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN live_rows USING (table_name, id)
UNION ALL SELECT *, 'kept' FROM live_rows ANTI JOIN winners USING (table_name, id)
