WITH objects(object_name, names, kind, row_count) AS (
    VALUES ('hired_employees', ['id', 'name', 'datetime', 'department_id', 'job_id'], 'table',
            (SELECT count(*) FROM hired_employees)),
           ('departments', ['id', 'department'], 'table', (SELECT count(*) FROM departments)),
           ('jobs', ['id', 'job'], 'table', (SELECT count(*) FROM jobs)),
           ('employees_hired_per_quarter', ['department', 'job', 'q1', 'q2', 'q3', 'q4'], 'view',
            (SELECT count(*) FROM quarterly_report)),
           ('departments_above_average_hires', ['id', 'department', 'hired'], 'view',
            (SELECT count(*) FROM above_average_report))
)
SELECT object_name, column_name, column_no::INTEGER AS column_no,
       if(column_name IN ('name', 'datetime', 'department', 'job'), 'string', 'bigint')
           AS column_type,
       kind, if(kind = 'table', 'migration', NULL) AS process, row_count
FROM (SELECT *, unnest(names) AS column_name, generate_subscripts(names, 1) AS column_no
      FROM objects)
