WITH days AS (
    SELECT unnest(generate_series(min(backup_date), max(backup_date), INTERVAL 1 DAY))::DATE
               AS backup_date
    FROM dated_snapshots
)
SELECT table_name, backup_date, coalesce(objects, 0) AS objects,
       coalesce(s.row_count, 0) AS row_count, coalesce(status, 'missing') AS status,
       s.row_count
           - lag(s.row_count IGNORE NULLS) OVER (PARTITION BY table_name ORDER BY backup_date)
           AS row_change
FROM (SELECT *, unnest(['hired_employees', 'departments', 'jobs']) AS table_name FROM days)
LEFT JOIN dated_snapshots AS s USING (table_name, backup_date)
