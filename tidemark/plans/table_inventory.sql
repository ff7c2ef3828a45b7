WITH ut AS (SELECT * FROM catalog_objects WHERE type = 'U' AND NOT is_ms_shipped)
SELECT object_id, database_name, schema_name, name, '[' || schema_name || '].[' || name || ']' AS full_name,
  CASE WHEN strpos(name, '_') = 0 THEN name ELSE split_part(name, '_', -1) END AS suffix,
  create_date, modify_date, description, CASE WHEN partitions IS NULL OR len(partitions) = 0 THEN NULL ELSE
  CAST(list_sum(list_transform(list_filter(partitions, lambda x: x.index_id = list_min(list_transform(partitions, lambda y: y.index_id))), lambda x: x.rows)) AS BIGINT) END AS rows FROM ut
