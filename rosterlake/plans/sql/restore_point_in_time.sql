WITH chosen AS (
    SELECT table_name, first(stamp ORDER BY created_at DESC, object_name) AS stamp
    FROM shards WHERE created_at <= TIMESTAMP '2022-01-31' GROUP BY table_name
)
SELECT * FROM live_rows ANTI JOIN chosen USING (table_name)
UNION ALL
SELECT table_name, id, label, datetime, department_id, job_id
FROM snapshot_rows JOIN chosen USING (table_name, stamp)
WHERE created_at <= TIMESTAMP '2022-01-31'
