SELECT table_name,
       array_to_string(
           [if(regexp_matches(f, '[;"]'), '"' || replace(f, '"', '""') || '"', f) FOR f IN fields],
           ';'
       ) AS line
FROM (SELECT table_name,
             [regexp_replace(coalesce(f, ''), '[\r\n]', ' ', 'g')
              FOR f IN [id::VARCHAR, label, datetime, department_id::VARCHAR, job_id::VARCHAR]
             ][1:if(table_name = 'hired_employees', 5, 2)] AS fields
      FROM live_rows)
