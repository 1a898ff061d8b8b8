SELECT year, grouping(quarter, department_id, job_id)::INTEGER AS total_level,
       quarter, department_id, job_id, count(*) AS hires, count(DISTINCT id) AS employees
FROM hires
GROUP BY year, CUBE (quarter, department_id, job_id)
