SELECT caller, table_name, rule, count(*) AS records,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (SELECT *, unnest(string_split(errors, ',')) AS rule FROM judged_records)
GROUP BY caller, table_name, rule
