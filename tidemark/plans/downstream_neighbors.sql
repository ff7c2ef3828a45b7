WITH nodes AS (SELECT object_id, database_name, schema_name, name, type FROM catalog_objects WHERE type IN ('U', 'V')), edges AS (SELECT c.constraint_object_id, c.constraint_name, c.referenced_object_id AS src, c.parent_object_id AS dst
  FROM (SELECT DISTINCT constraint_object_id, constraint_name, referenced_object_id, parent_object_id FROM foreign_key_columns) c
  WHERE c.referenced_object_id IN (SELECT object_id FROM nodes) AND c.parent_object_id IN (SELECT object_id FROM nodes))
SELECT e.constraint_object_id, n.object_id, n.schema_name, n.name, e.constraint_name
FROM edges e JOIN nodes n ON n.object_id = e.dst WHERE e.src = (SELECT src FROM edges GROUP BY src ORDER BY count(*) DESC, src LIMIT 1)
