WITH sent AS (
    SELECT request_id, received_at, 'request' AS scope,
           unnest(list_distinct(json_keys(document))) AS key_name
    FROM requests
    UNION ALL
    SELECT request_id, received_at, table_name, unnest(list_distinct(json_keys(record)))
    FROM posted_records
), known AS (
    SELECT table_name AS scope, field_name AS key_name FROM table_columns
    UNION ALL SELECT 'request', unnest(['hired_employees', 'employees', 'departments', 'jobs'])
)
SELECT scope, key_name, count(*) AS occurrences, count(DISTINCT request_id) AS requests,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM sent ANTI JOIN known USING (scope, key_name)
GROUP BY scope, key_name
