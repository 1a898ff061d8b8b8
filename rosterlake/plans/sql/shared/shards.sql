-- The backup objects that belong to a snapshot.
SELECT object_id, object_name, created_at, part.folder AS table_name, part.stamp AS stamp,
       try_cast(part.shard AS BIGINT) AS shard,
       first(part.stamp) OVER (PARTITION BY part.folder ORDER BY created_at DESC, object_name)
           = part.stamp AS is_latest
FROM (SELECT *, regexp_extract(object_name, '^backups/([^/]+)/([^/]+)_(\d{8})_(\d+)\.avro$',
                               ['folder', 'prefix', 'stamp', 'shard']) AS part
      FROM backup_objects)
WHERE part.folder = part.prefix AND part.folder <> ''
