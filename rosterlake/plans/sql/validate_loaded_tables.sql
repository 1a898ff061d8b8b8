SELECT live_rows.*,
       concat_ws(
           ',',
           CASE WHEN id IS NULL THEN 'id:null' END,
           CASE WHEN label IS NULL THEN field_name || ':null' END,
           CASE WHEN field_name <> 'name' THEN NULL
                WHEN datetime IS NULL THEN 'datetime:null'
                WHEN instant IS NULL THEN 'datetime:datetime_iso' END,
           CASE WHEN field_name = 'name' AND department_id IS NULL THEN 'department_id:null' END,
           CASE WHEN field_name = 'name' AND job_id IS NULL THEN 'job_id:null' END
       ) AS errors
FROM live_rows JOIN table_columns USING (table_name) LEFT JOIN iso_times USING (datetime)
WHERE field_no = 2 AND errors <> ''
