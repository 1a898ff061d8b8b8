SELECT year, quarter, department_id, job_id, count(*) AS hires,
       max(strftime(received_at, '%Y-%m')) AS last_batch
FROM (SELECT * FROM hires UNION ALL BY NAME SELECT * FROM posted_hires)
GROUP BY year, quarter, department_id, job_id
