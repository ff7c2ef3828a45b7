WITH nodes AS (SELECT object_id, database_name, schema_name, name, type FROM catalog_objects WHERE type IN ('U', 'V')), edges AS (SELECT c.constraint_object_id, c.constraint_name, c.referenced_object_id AS src, c.parent_object_id AS dst
  FROM (SELECT DISTINCT constraint_object_id, constraint_name, referenced_object_id, parent_object_id FROM foreign_key_columns) c
  WHERE c.referenced_object_id IN (SELECT object_id FROM nodes) AND c.parent_object_id IN (SELECT object_id FROM nodes)), keys AS (SELECT object_id, lower(database_name) AS db, lower(schema_name || '.' || name) AS k FROM nodes
  UNION SELECT object_id, lower(database_name), lower(name) FROM nodes),
uses AS (SELECT u.*, k.object_id FROM report_usage u JOIN keys k
  ON k.k = lower(trim(replace(replace(u.object_name, '[', ''), ']', ''))) AND (u.database_name IS NULL OR lower(u.database_name) = k.db)),
detail AS (SELECT f.constraint_object_id, string_agg('[' || c.name || ']', ', ' ORDER BY f.constraint_column_id) AS detail
  FROM foreign_key_columns f LEFT JOIN catalog_columns c ON c.object_id = f.referenced_object_id AND c.column_id = f.referenced_column_id GROUP BY 1)
SELECT 'object:' || CAST(e.src AS VARCHAR) AS src, 'object:' || CAST(e.dst AS VARCHAR) AS dst, 'references' AS edge_type, e.constraint_name AS label, d.detail
FROM edges e LEFT JOIN detail d ON d.constraint_object_id = e.constraint_object_id
UNION ALL
SELECT 'report:' || u.report_name, 'object:' || CAST(u.object_id AS VARCHAR), 'uses', NULL, u.used_for FROM uses u
