-- Each request once; document is its body if that is a JSON object.
SELECT DISTINCT *,
       CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS document
FROM insert_requests
