WITH loads AS (
    SELECT * FROM loadable_files WHERE table_name = 'hired_employees'
), overwritten AS (
    SELECT request_id, id, first(file_id ORDER BY uploaded_at, file_id) AS file_id
    FROM posted_employees JOIN loads ON uploaded_at > received_at
    GROUP BY request_id, id
), present AS (
    SELECT id FROM loaded_rows WHERE table_name = 'hired_employees' AND id IS NOT NULL
    UNION SELECT id FROM posted_employees JOIN loads ON is_last AND received_at >= uploaded_at
)
SELECT *, id IN (SELECT id FROM present) AS is_recovered
FROM overwritten ANTI JOIN parsed_lines USING (file_id, id)
