WITH r AS (SELECT server_name, job_id, CAST(row_number() OVER (PARTITION BY server_name ORDER BY lower(name), job_id) AS INTEGER) AS job_rank FROM agent_jobs)
SELECT s.server_name, s.job_id, s.step_id, r.job_rank, s.step_name || ' (' || CAST(r.job_rank AS VARCHAR) || ')' AS label, s.subsystem,
  CAST((s.last_run_duration // 10000) * 3600 + ((s.last_run_duration // 100) % 100) * 60 + s.last_run_duration % 100 AS BIGINT) AS seconds, CAST((CAST((s.last_run_duration // 10000) * 3600 + ((s.last_run_duration // 100) % 100) * 60 + s.last_run_duration % 100 AS BIGINT) + 31) // 60 AS BIGINT) AS minutes,
  s.retry_attempts, s.retry_interval,
  CASE WHEN s.last_run_outcome = 1 AND s.last_run_date <> 0 THEN make_timestamp(s.last_run_date // 10000, (s.last_run_date // 100) % 100, s.last_run_date % 100, s.last_run_time // 10000, (s.last_run_time // 100) % 100, s.last_run_time % 100) END AS last_run
FROM job_steps s JOIN r ON r.server_name = s.server_name AND r.job_id = s.job_id
