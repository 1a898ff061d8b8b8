WITH RECURSIVE counts AS (
    SELECT year, department_id, job_id, count(*) AS n FROM hires GROUP BY ALL
), estimates AS (
    SELECT 0 AS iteration, year, department_id, job_id, n AS known, n::DOUBLE AS estimate
    FROM counts WHERE department_id IS NOT NULL AND job_id IS NOT NULL
    UNION ALL
    SELECT iteration + 1, year, department_id, job_id, known, known + coalesce(sum(part), 0)
    FROM (SELECT e.*,
                 u.n * estimate / sum(estimate) OVER (PARTITION BY u.year, u.department_id, u.job_id)
                     AS part
          FROM estimates AS e
          LEFT JOIN (SELECT * FROM counts WHERE department_id IS NULL OR job_id IS NULL) AS u
            ON u.year = e.year AND coalesce(u.department_id = e.department_id, true)
               AND coalesce(u.job_id = e.job_id, true)
          WHERE iteration < 10)
    GROUP BY iteration, year, department_id, job_id, known
)
SELECT * EXCLUDE (iteration) FROM estimates WHERE iteration = 10
