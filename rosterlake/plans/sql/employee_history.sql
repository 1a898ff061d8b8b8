WITH stamps AS (
    SELECT stamp, row_number() OVER (ORDER BY stamp) AS position,
           lead(stamp) OVER (ORDER BY stamp) AS next_stamp
    FROM shards WHERE table_name = 'hired_employees' GROUP BY stamp
), sightings AS (
    SELECT *, position - row_number() OVER (
                  PARTITION BY id, name, datetime, department_id, job_id ORDER BY stamp) AS run
    FROM (SELECT DISTINCT id, label AS name, datetime, department_id, job_id, stamp
          FROM snapshot_rows WHERE table_name = 'hired_employees' AND id IS NOT NULL)
    JOIN stamps USING (stamp)
)
SELECT id, name, datetime, department_id, job_id, min(stamp) AS valid_from,
       last(next_stamp ORDER BY stamp) AS valid_to
FROM sightings
GROUP BY id, name, datetime, department_id, job_id, run
