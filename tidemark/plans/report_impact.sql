WITH nodes AS (SELECT object_id, database_name, schema_name, name, type FROM catalog_objects WHERE type IN ('U', 'V')), edges AS (SELECT c.constraint_object_id, c.constraint_name, c.referenced_object_id AS src, c.parent_object_id AS dst
  FROM (SELECT DISTINCT constraint_object_id, constraint_name, referenced_object_id, parent_object_id FROM foreign_key_columns) c
  WHERE c.referenced_object_id IN (SELECT object_id FROM nodes) AND c.parent_object_id IN (SELECT object_id FROM nodes)), keys AS (SELECT object_id, lower(database_name) AS db, lower(schema_name || '.' || name) AS k FROM nodes
  UNION SELECT object_id, lower(database_name), lower(name) FROM nodes),
uses AS (SELECT u.*, k.object_id FROM report_usage u JOIN keys k
  ON k.k = lower(trim(replace(replace(u.object_name, '[', ''), ']', ''))) AND (u.database_name IS NULL OR lower(u.database_name) = k.db))
SELECT e.src AS parent_id, e.dst AS child_id, e.constraint_name, u.report_name, u.used_for FROM edges e JOIN uses u ON u.object_id = e.dst
