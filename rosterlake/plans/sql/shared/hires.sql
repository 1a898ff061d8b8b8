-- Employee rows whose time is written in the UTC form, with that time parsed.
SELECT *, year(hired_at)::INTEGER AS year, quarter(hired_at)::INTEGER AS quarter
FROM hired_employees JOIN utc_times USING (datetime)
