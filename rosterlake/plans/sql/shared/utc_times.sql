-- Every stored or backed-up text that is a real time in the UTC form.
SELECT datetime, try_cast(left(datetime, 19) AS TIMESTAMP) AS hired_at
FROM (SELECT datetime FROM hired_employees UNION SELECT datetime FROM backup_employees)
WHERE regexp_full_match(datetime, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
  AND year(hired_at) >= 1
