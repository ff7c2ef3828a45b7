WITH RECURSIVE t AS (SELECT object_id, database_name, schema_name, name FROM catalog_objects WHERE type = 'U'),
e AS (
  SELECT DISTINCT parent_object_id AS x, referenced_object_id AS y FROM foreign_key_columns
  WHERE parent_object_id <> referenced_object_id
    AND parent_object_id IN (SELECT object_id FROM t) AND referenced_object_id IN (SELECT object_id FROM t)
), reach AS (
  SELECT x, y FROM e UNION SELECT r.x, e.y FROM reach r JOIN e ON e.x = r.y
), grouped AS (
  SELECT t.*, least(object_id, coalesce((
    SELECT min(a.y) FROM reach a JOIN reach b ON b.x = a.y AND b.y = a.x WHERE a.x = t.object_id), object_id)) AS group_id
  FROM t
), d AS (
  SELECT DISTINCT a.group_id AS x, b.group_id AS y FROM e JOIN grouped a ON a.object_id = e.x JOIN grouped b ON b.object_id = e.y
  WHERE a.group_id <> b.group_id
), step AS (
  SELECT DISTINCT group_id AS g, 0 AS level FROM grouped UNION SELECT d.x, s.level + 1 FROM step s JOIN d ON d.y = s.g
)
SELECT object_id, database_name, schema_name, name, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
  (SELECT max(level) FROM step WHERE g = group_id) AS level
FROM grouped
