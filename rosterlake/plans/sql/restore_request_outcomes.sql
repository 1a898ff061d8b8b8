WITH sizes AS (
    SELECT object_id, count(*) AS size
    FROM (SELECT object_id FROM backup_employees
          UNION ALL SELECT object_id FROM backup_departments
          UNION ALL SELECT object_id FROM backup_jobs)
    GROUP BY object_id
)
SELECT restore_id, if(stamp IS NULL, 404, 200) AS status, stamp,
       count(*) FILTER (existed) AS objects,
       coalesce(sum(size) FILTER (existed), 0)::BIGINT AS rows_restored,
       count(*) FILTER (NOT existed) > 0 AS is_partial
FROM restore_requests
LEFT JOIN restore_shards USING (restore_id) LEFT JOIN sizes USING (object_id)
GROUP BY restore_id, stamp
