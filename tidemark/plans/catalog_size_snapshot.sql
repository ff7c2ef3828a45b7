WITH ut AS (SELECT * FROM catalog_objects WHERE type = 'U' AND NOT is_ms_shipped), a AS (SELECT max(modify_date) AS as_of FROM catalog_objects)
SELECT object_id, database_name, schema_name, name,
  CAST(coalesce(list_sum(list_transform(list_filter(coalesce(partitions, []), lambda x: x.index_id <= 1), lambda x: x.rows)), 0) AS BIGINT) AS rows,
  CASE WHEN list_contains(list_transform(coalesce(partitions, []), lambda x: x.index_id), 0) THEN 'Heap'
       WHEN list_contains(list_transform(coalesce(partitions, []), lambda x: x.index_id), 1) THEN 'Clustered' END AS storage,
  CAST(len(list_distinct(list_filter(list_transform(coalesce(partitions, []), lambda x: x.index_id), lambda i: i <> 0))) AS INTEGER) AS index_count,
  CAST(strftime((SELECT as_of FROM a), '%Y%m%d') AS INTEGER) AS snapshot_date_key, CAST(strftime((SELECT as_of FROM a), '%H%M%S') AS INTEGER) AS snapshot_time_key
FROM ut
