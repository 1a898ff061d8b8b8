SELECT id, name, datetime, department_id, job_id, request_id, received_at AS updated_at,
       min(received_at) OVER (PARTITION BY id) AS first_seen,
       count(*) OVER (PARTITION BY id) AS records
FROM posted_employees
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY received_at DESC, request_id DESC, list_name DESC, record_no DESC) = 1
