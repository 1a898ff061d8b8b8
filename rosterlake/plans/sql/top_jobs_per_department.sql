SELECT year, department_id, job_id, count(*) AS hires,
       rank() OVER (PARTITION BY year, department_id ORDER BY count(*) DESC)::INTEGER AS job_rank,
       count(*) / sum(count(*)) OVER (PARTITION BY year, department_id) AS share
FROM hires
WHERE department_id IS NOT NULL AND job_id IS NOT NULL
GROUP BY year, department_id, job_id
QUALIFY job_rank <= 3
