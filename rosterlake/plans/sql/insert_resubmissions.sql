SELECT r.request_id, r.list_name, r.record_no, r.id,
       CASE WHEN r.id IS NULL THEN 'untraceable' WHEN fix.id IS NULL THEN 'open' ELSE 'fixed' END
           AS status,
       fix.request_id AS fixed_request_id, fix.received_at AS fixed_at
FROM judged_records AS r
LEFT JOIN posted_employees AS fix ON fix.id = r.id AND fix.received_at > r.received_at
WHERE r.table_name = 'hired_employees' AND r.errors IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.request_id, r.list_name, r.record_no
                           ORDER BY fix.received_at, fix.request_id) = 1
