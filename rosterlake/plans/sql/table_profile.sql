WITH cells AS (
    SELECT table_name, field_name, field_no, is_row,
           [id, NULL, NULL, department_id, job_id][field_no] AS number,
           [NULL, label, datetime][field_no] AS text
    FROM table_columns LEFT JOIN (SELECT *, true AS is_row FROM live_rows) USING (table_name)
)
SELECT table_name, field_name AS column_name, count(is_row) AS row_count,
       count(is_row) - count(number) - count(text) AS null_count,
       count(*) FILTER (text = '') AS empty_count,
       count(DISTINCT number) + count(DISTINCT text) AS distinct_count,
       min(number) AS min_value, max(number) AS max_value, max(length(text))::INTEGER AS max_length
FROM cells
GROUP BY table_name, field_name
