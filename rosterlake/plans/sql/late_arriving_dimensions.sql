WITH uses AS (
    SELECT 'departments' AS table_name, department_id AS id, received_at FROM posted_employees
    UNION ALL SELECT 'jobs', job_id, received_at FROM posted_employees
), announced AS (
    SELECT table_name, id, min(received_at) AS announced_at
    FROM judged_records WHERE errors IS NULL GROUP BY table_name, id
)
SELECT table_name AS dimension, id, announced_at, min(received_at) AS first_used_at,
       count(*) AS records,
       count(*) FILTER (announced_at IS NULL OR received_at < announced_at) AS early_records
FROM uses ANTI JOIN live_rows USING (table_name, id) LEFT JOIN announced USING (table_name, id)
GROUP BY table_name, id, announced_at
