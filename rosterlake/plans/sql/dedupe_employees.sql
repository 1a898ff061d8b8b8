SELECT *, count(*) OVER (PARTITION BY id) AS row_count
FROM hired_employees
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY list_count([name, datetime]) + list_count([department_id, job_id]) DESC,
             datetime NULLS LAST, name NULLS LAST, department_id NULLS LAST, job_id NULLS LAST) = 1
UNION ALL
SELECT *, count(*) FROM hired_employees WHERE id IS NULL GROUP BY ALL
