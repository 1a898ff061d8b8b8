WITH hired_in_2021 AS (
    SELECT * FROM snapshot_rows JOIN utc_times USING (datetime) WHERE year(hired_at) = 2021
), averages AS (
    SELECT stamp, avg(n) AS average
    FROM (SELECT stamp, count(id) AS n FROM hired_in_2021 GROUP BY stamp, department_id)
    GROUP BY stamp
)
SELECT stamp, d.id, d.label AS department, count(e.id) AS hired, average
FROM hired_in_2021 AS e JOIN snapshot_rows AS d USING (stamp) JOIN averages USING (stamp)
WHERE d.table_name = 'departments' AND d.id = e.department_id
GROUP BY stamp, d.id, d.label, average
HAVING hired > average
