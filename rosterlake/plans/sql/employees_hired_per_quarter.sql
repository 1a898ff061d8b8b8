SELECT * FROM quarterly_report ORDER BY department NULLS FIRST, job NULLS FIRST
