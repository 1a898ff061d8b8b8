SELECT id, name, datetime, department_id, job_id, sum(copies)::BIGINT AS delta
FROM (SELECT *, 1 AS copies FROM hired_employees
      UNION ALL
      SELECT id, label, datetime, department_id, job_id, -1
      FROM snapshot_rows WHERE table_name = 'hired_employees' AND is_latest)
GROUP BY ALL
HAVING delta <> 0
