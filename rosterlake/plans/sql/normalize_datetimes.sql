SELECT hired_employees.*,
       CASE WHEN year(instant) BETWEEN 1 AND 9999
            THEN lpad(strftime(instant, '%Y-%m-%dT%H:%M:%SZ'), 20, '0') END AS normalized,
       CASE WHEN datetime IS NULL THEN 'null'
            WHEN normalized IS NULL THEN 'invalid'
            WHEN normalized = datetime THEN 'unchanged'
            ELSE 'rewritten' END AS status
FROM hired_employees LEFT JOIN iso_times USING (datetime)
