WITH p AS (SELECT f.constraint_object_id, f.constraint_name, f.constraint_column_id,
  '[' || po.name || '].[' || pc.name || '] = [' || ro.name || '].[' || rc.name || ']' AS t
  FROM foreign_key_columns f
  LEFT JOIN catalog_objects po ON po.object_id = f.parent_object_id
  LEFT JOIN catalog_objects ro ON ro.object_id = f.referenced_object_id
  LEFT JOIN catalog_columns pc ON pc.object_id = f.parent_object_id AND pc.column_id = f.parent_column_id
  LEFT JOIN catalog_columns rc ON rc.object_id = f.referenced_object_id AND rc.column_id = f.referenced_column_id),
jc AS (SELECT constraint_object_id, any_value(constraint_name) AS constraint_name, string_agg(t, ', ' ORDER BY constraint_column_id) AS condition
  FROM p GROUP BY 1 HAVING count(*) = count(t)) SELECT constraint_object_id, constraint_name, condition FROM jc
