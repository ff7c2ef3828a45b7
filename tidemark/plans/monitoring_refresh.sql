WITH runs AS (SELECT DISTINCT ON (server_name, instance_id) * FROM job_history WHERE step_id = 0)
SELECT r.server_name, r.instance_id, r.job_id, j.name AS job_name, j.category_name, r.run_status,
  CASE r.run_status WHEN 0 THEN 'Failed' WHEN 1 THEN 'Succeeded' WHEN 2 THEN 'Retry' WHEN 3 THEN 'Canceled' WHEN 4 THEN 'Running' END AS status_name,
  make_timestamp(run_date // 10000, (run_date // 100) % 100, run_date % 100, run_time // 10000, (run_time // 100) % 100, run_time % 100) AS start_time,
  make_timestamp(run_date // 10000, (run_date // 100) % 100, run_date % 100, run_time // 10000, (run_time // 100) % 100, run_time % 100)
    + to_seconds(CAST((run_duration // 10000) * 3600 + ((run_duration // 100) % 100) * 60 + run_duration % 100 AS BIGINT)) AS end_time,
  CAST((run_duration // 10000) * 3600 + ((run_duration // 100) % 100) * 60 + run_duration % 100 AS BIGINT) AS duration_seconds,
  r.run_date AS date_key, r.run_time AS time_key,
  CASE WHEN r.run_time < 70000 THEN 3 WHEN r.run_time < 153000 THEN 1 ELSE 2 END AS shift
FROM runs r LEFT JOIN agent_jobs j ON j.server_name = r.server_name AND j.job_id = r.job_id
