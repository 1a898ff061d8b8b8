-- The columns of the three tables.
SELECT table_name, unnest(names) AS field_name, generate_subscripts(names, 1) AS field_no
FROM (VALUES ('hired_employees', ['id', 'name', 'datetime', 'department_id', 'job_id']),
             ('departments', ['id', 'department']),
             ('jobs', ['id', 'job'])) AS listed(table_name, names)
