SELECT *, false AS is_restored FROM hired_employees
UNION ALL
SELECT DISTINCT id, label, datetime, department_id, job_id, true
FROM snapshot_rows ANTI JOIN hired_employees USING (id)
WHERE table_name = 'hired_employees' AND is_latest AND id IS NOT NULL
