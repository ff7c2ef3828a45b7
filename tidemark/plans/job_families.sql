SELECT server_name, job_id, name,
  CASE WHEN category_name = 'Report Server' THEN 'Report Server'
       ELSE split_part(split_part(name, '_', 1), '-', 1) END AS family
FROM agent_jobs
