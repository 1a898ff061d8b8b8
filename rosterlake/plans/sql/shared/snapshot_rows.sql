-- The rows of all snapshots of the three tables.
SELECT *
FROM (SELECT 'hired_employees' AS table_name, id, name AS label, datetime, department_id, job_id,
             object_id
      FROM backup_employees
      UNION ALL
      SELECT 'departments', id, department, NULL, NULL, NULL, object_id FROM backup_departments
      UNION ALL
      SELECT 'jobs', id, job, NULL, NULL, NULL, object_id FROM backup_jobs)
JOIN shards USING (table_name, object_id)
