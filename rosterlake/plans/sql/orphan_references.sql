SELECT dimension, id,
       CASE WHEN id IS NULL THEN 'null_id'
            WHEN dimension_rows = 0 THEN 'orphan'
            WHEN employee_rows = 0 THEN 'unused'
            WHEN dimension_rows > 1 THEN 'ambiguous' END AS problem,
       dimension_rows, employee_rows
FROM (SELECT dimension, id, count(*) FILTER (is_listing) AS dimension_rows,
             count(*) FILTER (NOT is_listing) AS employee_rows
      FROM (SELECT 'departments' AS dimension, id, true AS is_listing FROM departments
            UNION ALL SELECT 'jobs', id, true FROM jobs
            UNION ALL SELECT 'departments', department_id, false FROM hired_employees
            UNION ALL SELECT 'jobs', job_id, false FROM hired_employees)
      GROUP BY dimension, id)
WHERE problem IS NOT NULL
