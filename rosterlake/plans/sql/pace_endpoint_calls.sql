WITH RECURSIVE calls AS (
    SELECT *, date_trunc('minute', called_at) AS own_minute,
           row_number() OVER (PARTITION BY endpoint, caller ORDER BY called_at, call_id) AS place
    FROM (SELECT 'load_csv' AS endpoint, file_id AS call_id, NULL AS caller, uploaded_at AS called_at
          FROM upload_files
          UNION SELECT 'insert_data', request_id, caller, received_at FROM insert_requests)
), sent AS (
    -- With two calls a minute, a call goes at least a minute after the one two places before it.
    SELECT *, own_minute AS send_minute FROM calls WHERE place <= 2
    UNION ALL
    SELECT calls.*, greatest(calls.own_minute, sent.send_minute + INTERVAL 1 MINUTE)
    FROM sent JOIN calls ON calls.endpoint = sent.endpoint AND calls.place = sent.place + 2
                        AND calls.caller IS NOT DISTINCT FROM sent.caller
)
SELECT endpoint, call_id, caller, called_at,
       row_number() OVER (PARTITION BY endpoint, caller, own_minute ORDER BY place) > 2 AS is_breach,
       send_minute
FROM sent
