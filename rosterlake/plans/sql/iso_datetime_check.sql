SELECT datetime, count(*) AS row_count, bool_or(instant IS NOT NULL) AS is_valid,
       bool_or(hired_at IS NOT NULL) AS is_reportable
FROM hired_employees LEFT JOIN iso_times USING (datetime) LEFT JOIN utc_times USING (datetime)
WHERE datetime IS NOT NULL
GROUP BY datetime
