SELECT DISTINCT category_id, category_name,
  CASE WHEN category_class = 1 THEN (CASE WHEN lower(category_name) LIKE 'repl%' THEN 'Replication' WHEN category_name = 'Report Server' THEN 'Reports' ELSE 'Job' END)
       WHEN category_class = 2 THEN 'Alert' WHEN category_class = 3 THEN 'Operator' END AS class_name,
  CASE category_type WHEN 1 THEN 'Local' WHEN 2 THEN 'Multiserver' WHEN 3 THEN 'None' END AS type_name
FROM agent_jobs
