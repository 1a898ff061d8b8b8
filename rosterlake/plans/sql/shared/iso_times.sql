-- Every stored, backed-up or posted text that is valid ISO 8601, with its instant in UTC.
WITH texts AS (
    SELECT datetime FROM hired_employees
    UNION SELECT datetime FROM backup_employees
    UNION SELECT text FROM posted_fields WHERE field_name = 'datetime'
), matched AS (
    SELECT datetime,
           '((?:[01]\d|2[0-3])(?::[0-5]\d(?::[0-5]\d(?:[.,]\d+)?)?'
               || '|[0-5]\d(?:[0-5]\d(?:[.,]\d+)?)?)?)' AS time_form,
           regexp_extract(
               replace(datetime, 'Z', '+00:00'),
               '(?s)^(\d{4})(-\d\d-\d\d|\d{4}|-W\d\d(?:-[1-7])??|W\d\d[1-7]??)'
                   || '(?:.' || time_form || '(?:([+-])' || time_form || ')?)?$',
               ['year', 'rest', 'time', 'sign', 'zone']
           ) AS part
    FROM texts
), dated AS (
    SELECT datetime, part, replace(part.rest, '-', '') AS digits,
           try_cast(substr(digits, 2, 2) AS INTEGER) AS week_no,
           date_trunc('week', try_cast(part.year || '-01-04' AS DATE))::DATE + week_no * 7 - 8
               + try_cast(substr(digits || '1', 4, 1) AS INTEGER) AS week_day,
           CASE WHEN digits NOT LIKE 'W%'
                THEN try_cast(part.year || '-' || digits[1:2] || '-' || digits[3:4] AS DATE)
                WHEN week(week_day) = week_no THEN week_day END AS day,
           [rpad(replace(replace(t, ':', ''), ',', '.'), greatest(length(replace(t, ':', '')), 6)::INTEGER, '0')
            FOR t IN [part.time, part.zone]] AS clocks,
           [c[1:2]::BIGINT * 3600000000 + c[3:4]::BIGINT * 60000000
            + (c[5:13]::DECIMAL(18, 6) * 1000000)::BIGINT FOR c IN clocks] AS micros
    FROM matched
    WHERE part.year > '0000'
)
SELECT datetime,
       day + to_microseconds(micros[1] + if(part.sign = '-', 1, -1) * micros[2]) AS instant
FROM dated
WHERE year(day) <= 9999
