WITH final_rows AS (
    SELECT table_name, true AS is_backed_up FROM live_rows
    UNION ALL
    SELECT table_name, received_at <= TIMESTAMP '2022-01-01 08:00:00'
    FROM judged_records WHERE errors IS NULL
)
SELECT table_name, '20220101' AS stamp, count(*) FILTER (is_backed_up) AS row_count,
       (SELECT count(*) FROM requests WHERE received_at <= TIMESTAMP '2022-01-01 08:00:00')
           AS requests,
       count(is_backed_up) AS live_rows
FROM (SELECT DISTINCT table_name FROM table_columns) LEFT JOIN final_rows USING (table_name)
GROUP BY table_name
