-- The departments with more hires in 2021 than the average department id.
SELECT departments.id, department, count(hires.id) AS hired
FROM hires JOIN departments ON departments.id = department_id
WHERE year = 2021
GROUP BY departments.id, department
HAVING hired > (SELECT avg(n)
                FROM (SELECT count(id) AS n FROM hires WHERE year = 2021 GROUP BY department_id))
