WITH migrated AS (
    SELECT * EXCLUDE (file_id) FROM loaded_rows
    UNION ALL
    SELECT table_name, id, label, datetime, department_id, job_id
    FROM judged_records WHERE errors IS NULL
), hired_in_2021 AS (
    SELECT *, quarter(try_cast(left(datetime, 10) AS DATE)) AS quarter
    FROM migrated
    WHERE regexp_full_match(datetime, '2021-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
      AND quarter IS NOT NULL
)
SELECT 'per_quarter' AS report, NULL::BIGINT AS id, d.label AS department, j.label AS job,
       count(*) FILTER (quarter = 1) AS q1, count(*) FILTER (quarter = 2) AS q2,
       count(*) FILTER (quarter = 3) AS q3, count(*) FILTER (quarter = 4) AS q4,
       NULL::BIGINT AS hired
FROM hired_in_2021 AS e
JOIN migrated AS d ON d.table_name = 'departments' AND d.id = e.department_id
JOIN migrated AS j ON j.table_name = 'jobs' AND j.id = e.job_id
GROUP BY d.label, j.label
UNION ALL
SELECT 'above_average', d.id, d.label, NULL, NULL, NULL, NULL, NULL, count(e.id)
FROM hired_in_2021 AS e
JOIN migrated AS d ON d.table_name = 'departments' AND d.id = e.department_id
GROUP BY d.id, d.label
HAVING count(e.id) > (SELECT avg(n)
                      FROM (SELECT count(id) AS n FROM hired_in_2021 GROUP BY department_id))
