-- Valid posted employees whose time is written in the UTC form.
SELECT *, try_cast(left(datetime, 19) AS TIMESTAMP) AS hired_at,
       year(hired_at)::INTEGER AS year, quarter(hired_at)::INTEGER AS quarter
FROM posted_employees
WHERE regexp_full_match(datetime, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
