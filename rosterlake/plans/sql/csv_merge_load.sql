WITH winners AS (
    SELECT id, label AS name, datetime, department_id, job_id
    FROM parsed_lines
    WHERE table_name = 'hired_employees' AND table_id = table_name AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id
                               ORDER BY uploaded_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT *, if(id IN (SELECT id FROM hired_employees), 'updated', 'inserted') AS action FROM winners
UNION ALL
SELECT *, 'kept' FROM hired_employees ANTI JOIN winners USING (id)
