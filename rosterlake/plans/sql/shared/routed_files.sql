-- Uploads with the table that their name selects.
SELECT *, CASE WHEN contains(file_name, 'hired_employees') THEN 'hired_employees'
               WHEN contains(file_name, 'departments') THEN 'departments'
               WHEN contains(file_name, 'jobs') THEN 'jobs' END AS table_name
FROM upload_files
