SELECT id, name, hired_at, year, quarter,
       department_id,
       (SELECT min(department) FROM departments WHERE departments.id = department_id) AS department,
       job_id,
       (SELECT min(job) FROM jobs WHERE jobs.id = job_id) AS job
FROM hires
