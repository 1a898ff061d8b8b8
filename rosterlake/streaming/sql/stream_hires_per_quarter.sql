SELECT year, department, job,
       count(*) FILTER (quarter = 1) AS q1, count(*) FILTER (quarter = 2) AS q2,
       count(*) FILTER (quarter = 3) AS q3, count(*) FILTER (quarter = 4) AS q4
FROM (SELECT * FROM hires UNION ALL BY NAME SELECT * FROM posted_hires)
JOIN departments ON departments.id = department_id JOIN jobs ON jobs.id = job_id
GROUP BY year, department, job
