WITH rotation AS (
    SELECT table_name, max(stamp) AS stamp, unit, place
    FROM dated_snapshots
    JOIN (VALUES ('day', 7, 1), ('week', 4, 2), ('month', 12, 3)) AS rules(unit, periods, place)
      ON status = 'ok'
    GROUP BY table_name, unit, periods, place, date_trunc(unit, backup_date)
    QUALIFY row_number() OVER (PARTITION BY table_name, unit ORDER BY max(stamp) DESC) <= periods
    UNION ALL
    SELECT table_name, first(stamp ORDER BY created_at DESC, object_name), 'latest', 0
    FROM shards
    GROUP BY table_name
)
SELECT table_name, stamp, objects, row_count, status,
       coalesce(string_agg(unit, ',' ORDER BY place), '') AS kept_as
FROM snapshot_health LEFT JOIN rotation USING (table_name, stamp)
GROUP BY ALL
