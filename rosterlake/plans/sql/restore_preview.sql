WITH saved AS (
    SELECT table_name, id, label, datetime, department_id, job_id FROM snapshot_rows WHERE is_latest
), effects AS (
    SELECT table_name, 'doubled' AS effect FROM (FROM saved INTERSECT ALL FROM live_rows)
    UNION ALL SELECT table_name, 'added' FROM (FROM saved EXCEPT ALL FROM live_rows)
    UNION ALL SELECT table_name, 'regained' FROM (FROM saved EXCEPT FROM live_rows)
    UNION ALL SELECT table_name, 'lost' FROM (FROM live_rows EXCEPT ALL FROM saved)
)
SELECT table_name, stamp, count(*) FILTER (effect = 'doubled') AS rows_doubled,
       count(*) FILTER (effect = 'regained') AS rows_regained,
       count(*) FILTER (effect = 'added') - rows_regained AS surplus_copies,
       count(*) FILTER (effect = 'lost') AS rows_lost
FROM (SELECT DISTINCT table_name FROM table_columns)
LEFT JOIN (SELECT DISTINCT table_name, stamp FROM shards WHERE is_latest) USING (table_name)
LEFT JOIN effects USING (table_name)
GROUP BY table_name, stamp
