SELECT table_name, id, count(*) AS row_count,
       count(DISTINCT (label, datetime, department_id, job_id)) AS versions,
       concat_ws(',', if(count(DISTINCT [label]) > 1, field_name, NULL),
                 if(count(DISTINCT [datetime]) > 1, 'datetime', NULL),
                 if(count(DISTINCT [department_id]) > 1, 'department_id', NULL),
                 if(count(DISTINCT [job_id]) > 1, 'job_id', NULL)) AS differing_columns
FROM live_rows JOIN table_columns USING (table_name)
WHERE id IS NOT NULL AND field_no = 2
GROUP BY table_name, id, field_name
HAVING count(*) > 1
