-- The size and health of each snapshot of the three tables.
SELECT table_name, stamp, try_strptime(stamp, '%Y%m%d')::DATE AS backup_date,
       count(*) AS objects, coalesce(sum(size), 0)::BIGINT AS row_count,
       CASE WHEN list(shard ORDER BY shard) IS DISTINCT FROM range(objects) THEN 'incomplete'
            WHEN row_count = 0 THEN 'empty'
            ELSE 'ok' END AS status
FROM shards
LEFT JOIN (SELECT object_id, count(*) AS size FROM snapshot_rows GROUP BY ALL) USING (object_id)
WHERE table_name IN ('hired_employees', 'departments', 'jobs')
GROUP BY table_name, stamp
