-- For each restore request that finds a snapshot, all objects of that snapshot.
WITH found AS (
    SELECT restore_id, requested_at, table_name,
           first(stamp ORDER BY created_at DESC, object_name) AS stamp
    FROM restore_requests JOIN shards ON table_id = table_name AND created_at <= requested_at
    GROUP BY ALL
)
SELECT *, created_at <= requested_at AS existed FROM found JOIN shards USING (table_name, stamp)
