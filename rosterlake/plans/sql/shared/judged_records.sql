-- Each record with its values, and errors that are null if it is valid.
WITH objects AS (
    SELECT request_id, list_name, record_no,
           max(int_value) FILTER (field_no = 1) AS id,
           max(text) FILTER (field_no = 2) AS label,
           max(text) FILTER (field_no = 3) AS datetime,
           max(int_value) FILTER (field_no = 4) AS department_id,
           max(int_value) FILTER (field_no = 5) AS job_id,
           string_agg(
               field_name || ':'
                   || coalesce(error, CASE WHEN field_no = 3 AND instant IS NULL THEN 'datetime_iso' END),
               ',' ORDER BY field_no
           ) AS broken
    FROM posted_fields LEFT JOIN iso_times ON text = iso_times.datetime
    GROUP BY request_id, list_name, record_no
)
SELECT * EXCLUDE (broken), if(json_type(record) = 'OBJECT', broken, 'record_type') AS errors
FROM posted_records LEFT JOIN objects USING (request_id, list_name, record_no)
