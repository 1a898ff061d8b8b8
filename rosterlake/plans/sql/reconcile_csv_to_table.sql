WITH sides AS (
    SELECT * EXCLUDE (file_id), true AS is_source FROM loaded_rows
    UNION ALL SELECT *, false FROM live_rows
), grouped AS (
    SELECT id, count(*) FILTER (is_source) AS source_rows,
           count(*) FILTER (NOT is_source) AS target_rows,
           list(content ORDER BY content) FILTER (is_source) AS in_source,
           list(content ORDER BY content) FILTER (NOT is_source) AS in_target
    FROM (SELECT *, json_array(label, datetime, department_id, job_id)::VARCHAR AS content
          FROM sides WHERE table_name = 'hired_employees')
    GROUP BY id
)
SELECT id,
       CASE WHEN target_rows = 0 THEN 'missing'
            WHEN source_rows = 0 THEN 'extra'
            WHEN list_sort(list_distinct(in_source)) <> list_sort(list_distinct(in_target))
            THEN 'changed'
            WHEN in_source <> in_target THEN 'copies' END AS status,
       source_rows, target_rows
FROM grouped
WHERE status IS NOT NULL
