WITH h AS (SELECT DISTINCT server_name, instance_id, job_id, step_id FROM job_history), r AS (
  SELECT 'runs to jobs' AS relationship, {'a': server_name, 'b': job_id, 'c': 0} AS k,
    EXISTS (FROM agent_jobs j WHERE j.server_name = h.server_name AND j.job_id = h.job_id) AS found
  FROM h WHERE step_id = 0
  UNION ALL
  SELECT 'step runs to steps', {'a': server_name, 'b': job_id, 'c': step_id},
    EXISTS (FROM job_steps s WHERE s.server_name = h.server_name AND s.job_id = h.job_id AND s.step_id = h.step_id)
  FROM h WHERE step_id > 0
  UNION ALL
  SELECT 'steps to jobs', {'a': server_name, 'b': job_id, 'c': 0},
    EXISTS (FROM agent_jobs j WHERE j.server_name = s.server_name AND j.job_id = s.job_id)
  FROM job_steps s
  UNION ALL
  SELECT 'schedules to jobs', {'a': server_name, 'b': job_id, 'c': 0},
    EXISTS (FROM agent_jobs j WHERE j.server_name = s.server_name AND j.job_id = s.job_id)
  FROM job_schedules s
  UNION ALL
  SELECT 'lines to products', {'a': '', 'b': '', 'c': product_key}, EXISTS (FROM products p WHERE p.product_key = l.product_key)
  FROM (SELECT DISTINCT line_id, product_key FROM invoice_lines) l
  UNION ALL
  SELECT 'key columns to objects', {'a': '', 'b': '', 'c': referenced_object_id},
    EXISTS (FROM catalog_objects o WHERE o.object_id = f.referenced_object_id)
  FROM foreign_key_columns f
)
SELECT relationship, count(*) AS rows, count(*) FILTER (NOT found) AS unmatched_rows,
  count(DISTINCT k) FILTER (NOT found) AS unmatched_keys
FROM r GROUP BY ALL
