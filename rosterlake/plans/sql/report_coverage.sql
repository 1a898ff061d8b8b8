WITH matched AS (
    SELECT *, (SELECT count(*) FROM departments WHERE departments.id = department_id) AS d,
           (SELECT count(*) FROM jobs WHERE jobs.id = job_id) AS j
    FROM hired_employees LEFT JOIN utc_times USING (datetime)
)
SELECT department_id,
       CASE WHEN datetime IS NULL THEN 'null_datetime'
            WHEN hired_at IS NULL THEN 'unreadable_datetime'
            WHEN year(hired_at) <> 2021 THEN 'other_year'
            WHEN d = 0 THEN 'no_department'
            WHEN j = 0 THEN 'no_job'
            WHEN d * j > 1 THEN 'multiplied'
            ELSE 'counted_once' END AS reason,
       count(*) AS row_count, sum(if(year(hired_at) = 2021, d * j, 0))::BIGINT AS report_count
FROM matched
GROUP BY department_id, reason
