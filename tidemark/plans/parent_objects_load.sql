SELECT object_id AS parent_object_id, 'object:' || object_id AS parent_node_id, schema_name AS parent_object_schema,
  name AS parent_object_name, type_desc AS object_type
FROM catalog_objects WHERE type IN ('U', 'V')
