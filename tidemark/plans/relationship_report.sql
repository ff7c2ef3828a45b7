WITH ut AS (SELECT * FROM catalog_objects WHERE type = 'U' AND NOT is_ms_shipped), p AS (SELECT f.constraint_object_id, f.constraint_name, f.constraint_column_id,
  '[' || po.name || '].[' || pc.name || '] = [' || ro.name || '].[' || rc.name || ']' AS t
  FROM foreign_key_columns f
  LEFT JOIN catalog_objects po ON po.object_id = f.parent_object_id
  LEFT JOIN catalog_objects ro ON ro.object_id = f.referenced_object_id
  LEFT JOIN catalog_columns pc ON pc.object_id = f.parent_object_id AND pc.column_id = f.parent_column_id
  LEFT JOIN catalog_columns rc ON rc.object_id = f.referenced_object_id AND rc.column_id = f.referenced_column_id),
jc AS (SELECT constraint_object_id, any_value(constraint_name) AS constraint_name, string_agg(t, ', ' ORDER BY constraint_column_id) AS condition
  FROM p GROUP BY 1 HAVING count(*) = count(t)),
inv AS (SELECT object_id, database_name, '[' || schema_name || '].[' || name || ']' AS full_name, CASE WHEN partitions IS NULL OR len(partitions) = 0 THEN NULL ELSE
  CAST(list_sum(list_transform(list_filter(partitions, lambda x: x.index_id = list_min(list_transform(partitions, lambda y: y.index_id))), lambda x: x.rows)) AS BIGINT) END AS rows FROM ut),
c AS (SELECT DISTINCT constraint_object_id, constraint_name, parent_object_id, referenced_object_id FROM foreign_key_columns)
SELECT c.constraint_object_id, c.constraint_name, ch.database_name, ch.full_name AS child_table, pa.full_name AS parent_table,
  jc.condition AS join_condition, ch.rows AS child_rows, pa.rows AS parent_rows
FROM c JOIN inv ch ON ch.object_id = c.parent_object_id JOIN inv pa ON pa.object_id = c.referenced_object_id
LEFT JOIN jc ON jc.constraint_object_id = c.constraint_object_id
