WITH marked AS (
    SELECT *, coalesce(received_at > lag(received_at) OVER sent + INTERVAL 600 SECONDS, true)
                  AS starts
    FROM requests
    WHERE body IS NOT NULL
    WINDOW sent AS (PARTITION BY caller, body ORDER BY received_at, request_id)
)
SELECT first(request_id ORDER BY received_at, request_id) AS first_request_id, caller,
       min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS attempts
FROM (SELECT *, count(*) FILTER (starts)
                    OVER (PARTITION BY caller, body ORDER BY received_at, request_id) AS burst
      FROM marked)
GROUP BY caller, body, burst
HAVING count(*) > 1
