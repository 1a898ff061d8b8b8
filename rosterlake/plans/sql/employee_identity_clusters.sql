WITH RECURSIVE links AS (
    SELECT DISTINCT a.id AS source, b.id AS target
    FROM named_employees AS a JOIN named_employees AS b USING (folded, datetime)
    WHERE a.id <> b.id
), reachable AS (
    SELECT DISTINCT id, id AS other FROM hired_employees WHERE id IS NOT NULL
    UNION
    SELECT id, target FROM reachable JOIN links ON other = source
)
SELECT id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY id
