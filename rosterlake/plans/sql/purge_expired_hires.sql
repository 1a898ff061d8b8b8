SELECT object_id, id, name, datetime, department_id, job_id
FROM (SELECT NULL::BIGINT AS object_id, * FROM hired_employees
      UNION ALL BY NAME SELECT * FROM backup_employees SEMI JOIN backup_objects USING (object_id))
LEFT JOIN (SELECT * FROM iso_times WHERE year(instant) BETWEEN 1 AND 9999) USING (datetime)
QUALIFY (if(id IS NULL, instant, max(instant) OVER (PARTITION BY id)) < TIMESTAMP '2019-01-01')
        IS NOT TRUE
