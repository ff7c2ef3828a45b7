SELECT server_name, job_id, name, category_name, CAST(row_number() OVER (PARTITION BY server_name ORDER BY lower(name), job_id) AS INTEGER) AS job_rank, enabled,
  coalesce(owner_name, 'Unknown') AS owner,
  CASE WHEN last_run_date IS NULL OR last_run_date = 0 THEN NULL ELSE make_timestamp(last_run_date // 10000, (last_run_date // 100) % 100, last_run_date % 100, last_run_time // 10000, (last_run_time // 100) % 100, last_run_time % 100) END AS last_run,
  coalesce(last_run_outcome, 0) AS last_outcome, CAST((last_run_duration // 10000) * 3600 + ((last_run_duration // 100) % 100) * 60 + last_run_duration % 100 AS BIGINT) AS last_seconds
FROM agent_jobs
