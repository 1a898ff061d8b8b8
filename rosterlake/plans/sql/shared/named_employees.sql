-- Employees that have an id and a name, with the name folded.
SELECT DISTINCT id, lower(regexp_replace(trim(name, ' '), ' +', ' ', 'g')) AS folded,
       datetime, department_id
FROM hired_employees
WHERE id IS NOT NULL AND folded <> ''
