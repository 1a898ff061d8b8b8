-- One row per element of a record list.
WITH lists AS (
    SELECT *, unnest(['hired_employees', 'employees', 'departments', 'jobs']) AS list_name
    FROM requests
), arrays AS (
    SELECT *, json_extract(json_extract(document, '$.' || list_name), '$[*]') AS elements FROM lists
)
SELECT request_id, received_at, caller, list_name,
       generate_subscripts(elements, 1)::INTEGER AS record_no,
       if(list_name = 'employees', 'hired_employees', list_name) AS table_name,
       coalesce(unnest(elements), 'null'::JSON) AS record
FROM arrays
