WITH stamps AS (
    SELECT table_name, stamp, lag(stamp) OVER (PARTITION BY table_name ORDER BY stamp) AS previous
    FROM shards WHERE table_name IN ('departments', 'jobs') GROUP BY table_name, stamp
    QUALIFY previous IS NOT NULL
), labels AS (
    SELECT table_name, stamp, id, min(label) AS label, true AS is_present
    FROM snapshot_rows WHERE id IS NOT NULL GROUP BY table_name, stamp, id
), earlier AS (
    SELECT labels.* REPLACE (stamps.stamp AS stamp)
    FROM labels JOIN stamps ON labels.table_name = stamps.table_name AND labels.stamp = previous
), later AS (
    SELECT * FROM labels SEMI JOIN stamps USING (table_name, stamp)
), changes AS (
    SELECT table_name AS dimension, stamp, id,
           CASE WHEN earlier.is_present IS NULL THEN 'added'
                WHEN later.is_present IS NULL THEN 'removed'
                WHEN earlier.label IS DISTINCT FROM later.label THEN 'renamed' END AS change_type,
           earlier.label AS old_label, later.label AS new_label
    FROM earlier FULL JOIN later USING (table_name, stamp, id)
)
SELECT *, (SELECT count(*) FROM hired_employees
           WHERE changes.id = if(dimension = 'jobs', job_id, department_id)) AS employees
FROM changes
WHERE change_type IS NOT NULL
