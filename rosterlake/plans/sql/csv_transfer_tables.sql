SELECT * REPLACE (nullif(regexp_replace(label, '[\r\n]', ' ', 'g'), '') AS label,
                  nullif(regexp_replace(datetime, '[\r\n]', ' ', 'g'), '') AS datetime)
FROM live_rows
