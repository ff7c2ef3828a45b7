WITH runs AS (SELECT DISTINCT ON (server_name, instance_id) * FROM job_history WHERE step_id = 0)
SELECT server_name, instance_id, run_time,
  CASE WHEN run_time < 70000 THEN 3 WHEN run_time < 153000 THEN 1 ELSE 2 END AS shift,
  'Shift ' || CAST(CASE WHEN run_time < 70000 THEN 3 WHEN run_time < 153000 THEN 1 ELSE 2 END AS VARCHAR) AS shift_name FROM runs
