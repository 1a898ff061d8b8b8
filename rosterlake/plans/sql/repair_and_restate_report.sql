WITH RECURSIVE titles AS (
    SELECT id, job, if(title <> '', min(id) OVER (PARTITION BY title), id) AS survivor
    FROM (SELECT id, min(job) AS job,
                 lower(regexp_replace(trim(min(job), ' '), ' +', ' ', 'g')) AS title
          FROM jobs WHERE id IS NOT NULL GROUP BY id)
), conformed AS (
    SELECT e.id, name, lower(regexp_replace(trim(name, ' '), ' +', ' ', 'g')) AS folded,
           CASE WHEN year(instant) BETWEEN 1 AND 9999 THEN date_trunc('second', instant) END
               AS hired_at,
           department_id, coalesce(survivor, job_id) AS job_id
    FROM hired_employees AS e
    LEFT JOIN iso_times USING (datetime) LEFT JOIN titles ON titles.id = job_id
), links AS (
    SELECT DISTINCT a.id AS source, b.id AS target
    FROM conformed AS a JOIN conformed AS b USING (folded, hired_at)
    WHERE a.id <> b.id AND folded <> ''
), reachable AS (
    SELECT DISTINCT id, id AS other FROM conformed
    UNION
    SELECT id, target FROM reachable JOIN links ON other = source
), repaired AS (
    SELECT DISTINCT person, name, hired_at, department_id, job_id
    FROM conformed LEFT JOIN (SELECT id, min(other) AS person FROM reachable GROUP BY id) USING (id)
    QUALIFY person IS NULL OR row_number() OVER (
        PARTITION BY person
        ORDER BY list_count([name, hired_at::VARCHAR]) + list_count([department_id, job_id]) DESC,
                 hired_at NULLS LAST, name NULLS LAST, department_id NULLS LAST, job_id NULLS LAST
    ) = 1
), matches AS (
    SELECT hired_at, department, job, false AS is_after
    FROM hires JOIN departments ON departments.id = department_id JOIN jobs ON jobs.id = job_id
    UNION ALL
    SELECT hired_at, department, job, true
    FROM repaired
    JOIN (SELECT id, min(department) AS department FROM departments GROUP BY id) AS named
      ON named.id = department_id
    JOIN titles ON titles.id = job_id
)
SELECT year(hired_at)::INTEGER AS year, quarter(hired_at)::INTEGER AS quarter, department, job,
       count(*) FILTER (NOT is_after) AS hires_before, count(*) FILTER (is_after) AS hires_after
FROM matches WHERE hired_at IS NOT NULL GROUP BY ALL
