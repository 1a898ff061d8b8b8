SELECT table_name, first(object_name ORDER BY created_at DESC, object_name) AS latest_object,
       max(created_at) AS created_at, max(stamp) FILTER (is_latest) AS stamp,
       count(*) FILTER (is_latest) AS objects, max(stamp) AS greatest_stamp
FROM shards
GROUP BY table_name
