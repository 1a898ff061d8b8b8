WITH from_files AS (
    SELECT json_array(id, label, datetime, department_id, job_id)::VARCHAR AS content,
           last(file_id ORDER BY uploaded_at, file_id) AS file_id
    FROM parsed_lines SEMI JOIN loadable_files USING (file_id)
    WHERE table_name = 'hired_employees'
    GROUP BY ALL
), from_requests AS (
    SELECT json_array(id, name, datetime, department_id, job_id)::VARCHAR AS content,
           last(request_id ORDER BY received_at, request_id) AS request_id
    FROM posted_employees
    GROUP BY ALL
)
SELECT * EXCLUDE (content),
       CASE WHEN file_id IS NULL THEN if(request_id IS NULL, 'unknown', 'request')
            ELSE if(request_id IS NULL, 'file', 'both') END AS origin
FROM (SELECT DISTINCT *, json_array(id, name, datetime, department_id, job_id)::VARCHAR AS content
      FROM hired_employees)
LEFT JOIN from_files USING (content) LEFT JOIN from_requests USING (content)
