WITH RECURSIVE nodes AS (SELECT object_id, database_name, schema_name, name, type FROM catalog_objects WHERE type IN ('U', 'V')), edges AS (SELECT c.constraint_object_id, c.constraint_name, c.referenced_object_id AS src, c.parent_object_id AS dst
  FROM (SELECT DISTINCT constraint_object_id, constraint_name, referenced_object_id, parent_object_id FROM foreign_key_columns) c
  WHERE c.referenced_object_id IN (SELECT object_id FROM nodes) AND c.parent_object_id IN (SELECT object_id FROM nodes)), e AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst),
walk(object_id, ancestor_id, depth) AS (
  SELECT dst, src, 1 FROM e
  UNION
  SELECT w.object_id, e.src, w.depth + 1 FROM walk w JOIN e ON e.dst = w.ancestor_id WHERE w.depth < (SELECT count(*) FROM nodes))
SELECT object_id, ancestor_id, CAST(min(depth) AS INTEGER) AS min_depth FROM walk GROUP BY 1, 2
