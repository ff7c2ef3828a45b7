WITH nodes AS (SELECT object_id, database_name, schema_name, name, type FROM catalog_objects WHERE type IN ('U', 'V')), edges AS (SELECT c.constraint_object_id, c.constraint_name, c.referenced_object_id AS src, c.parent_object_id AS dst
  FROM (SELECT DISTINCT constraint_object_id, constraint_name, referenced_object_id, parent_object_id FROM foreign_key_columns) c
  WHERE c.referenced_object_id IN (SELECT object_id FROM nodes) AND c.parent_object_id IN (SELECT object_id FROM nodes))
SELECT e1.src AS a_id, a.name AS a_name, e1.dst AS b_id, b.name AS b_name, e2.dst AS c_id, c.name AS c_name,
  e1.constraint_name AS first_constraint, e2.constraint_name AS second_constraint
FROM edges e1 JOIN edges e2 ON e2.src = e1.dst JOIN nodes a ON a.object_id = e1.src JOIN nodes b ON b.object_id = e1.dst JOIN nodes c ON c.object_id = e2.dst
