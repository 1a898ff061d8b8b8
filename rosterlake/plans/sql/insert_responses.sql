WITH per_table AS (
    SELECT request_id, count(*) - count(errors) AS good, count(errors) AS bad
    FROM judged_records GROUP BY request_id, table_name
), totals AS (
    SELECT request_id, coalesce(len(json_keys(any_value(document))), 0) AS members,
           coalesce(sum(good) FILTER (bad = 0), 0)::BIGINT AS successful_records,
           coalesce(sum(good), 0)::BIGINT AS inserted, coalesce(sum(bad), 0)::BIGINT AS rejected,
           CASE WHEN members = 0 THEN 'invalid'
                WHEN rejected = 0 THEN 'success'
                WHEN successful_records > 0 THEN 'partial'
                ELSE 'failed' END AS outcome
    FROM requests LEFT JOIN per_table USING (request_id)
    GROUP BY request_id
)
SELECT request_id, CASE outcome WHEN 'success' THEN 200 WHEN 'partial' THEN 207 ELSE 400 END AS status,
       outcome, successful_records, inserted, rejected
FROM totals
