WITH mapping AS (
    SELECT id AS job_id, min(id) OVER (PARTITION BY title) AS survivor
    FROM (SELECT id, lower(regexp_replace(trim(min(job), ' '), ' +', ' ', 'g')) AS title
          FROM jobs WHERE id IS NOT NULL GROUP BY id)
    WHERE title <> ''
)
SELECT id, name, datetime, department_id, coalesce(survivor, e.job_id) AS job_id,
       e.job_id AS old_job_id
FROM hired_employees AS e LEFT JOIN mapping USING (job_id)
