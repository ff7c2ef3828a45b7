WITH RECURSIVE nodes AS (SELECT object_id, database_name, schema_name, name, type FROM catalog_objects WHERE type IN ('U', 'V')), edges AS (SELECT c.constraint_object_id, c.constraint_name, c.referenced_object_id AS src, c.parent_object_id AS dst
  FROM (SELECT DISTINCT constraint_object_id, constraint_name, referenced_object_id, parent_object_id FROM foreign_key_columns) c
  WHERE c.referenced_object_id IN (SELECT object_id FROM nodes) AND c.parent_object_id IN (SELECT object_id FROM nodes)), e AS (SELECT src, dst FROM edges WHERE src <> dst),
walk(seed_id, id, prev_id, depth) AS (
  SELECT object_id, object_id, CAST(NULL AS BIGINT), 0 FROM nodes
  UNION ALL
  SELECT w.seed_id, e.src, w.id, w.depth + 1 FROM walk w JOIN e ON e.dst = w.id WHERE w.depth < 500)
SELECT w.seed_id, w.id, n.name, p.name AS previous_name, CAST(w.depth AS INTEGER) AS depth
FROM walk w JOIN nodes n ON n.object_id = w.id LEFT JOIN nodes p ON p.object_id = w.prev_id
