WITH per_request AS (
    SELECT r.received_at, r.caller, count(record_no) AS sent, count(errors) AS refused
    FROM requests AS r LEFT JOIN judged_records USING (request_id)
    GROUP BY request_id, r.received_at, r.caller
)
SELECT received_at::DATE - to_days(back) AS window_start, caller, count(*) AS requests,
       sum(sent)::BIGINT AS records, sum(refused)::BIGINT AS rejected,
       rejected / nullif(records, 0) AS reject_rate
FROM (SELECT *, unnest(range(7)) AS back FROM per_request)
GROUP BY window_start, caller
