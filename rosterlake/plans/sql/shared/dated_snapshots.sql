-- The snapshots whose stamp is a real date.
SELECT * FROM snapshot_health WHERE year(backup_date) > 0
