WITH copies AS (
    SELECT file_id, to_json([id::VARCHAR, label, datetime, department_id::VARCHAR, job_id::VARCHAR])
               AS content,
           count(*) AS n
    FROM parsed_lines GROUP BY ALL
)
SELECT file_id, table_name, previous_file_id, rows_kept,
       (SELECT count(*) FROM parsed_lines WHERE file_id = f.file_id) - rows_kept AS rows_added,
       (SELECT count(*) FROM parsed_lines WHERE file_id = f.previous_file_id) - rows_kept
           AS rows_removed
FROM (SELECT *, (SELECT coalesce(sum(least(a.n, b.n)), 0)::BIGINT
                 FROM copies AS a JOIN copies AS b USING (content)
                 WHERE a.file_id = l.previous_file_id AND b.file_id = l.file_id) AS rows_kept
      FROM loadable_files AS l) AS f
