-- The 2021 hires per department name and job name, joined row by row.
SELECT department, job,
       count(*) FILTER (quarter = 1) AS q1, count(*) FILTER (quarter = 2) AS q2,
       count(*) FILTER (quarter = 3) AS q3, count(*) FILTER (quarter = 4) AS q4
FROM hires JOIN departments ON departments.id = department_id JOIN jobs ON jobs.id = job_id
WHERE year = 2021
GROUP BY department, job
