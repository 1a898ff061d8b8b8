SELECT *, hired > average AS is_above
FROM (SELECT year, department_id, count(id) AS hired,
             avg(count(id)) OVER (PARTITION BY year) AS average
      FROM hires GROUP BY year, department_id)
