SELECT caller, date_trunc('minute', received_at) AS minute_start, count(*) AS requests,
       list(request_id ORDER BY received_at, request_id)[3] AS first_excess_id
FROM requests
GROUP BY caller, minute_start
HAVING count(*) > 2
