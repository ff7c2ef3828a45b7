WITH runs AS (SELECT DISTINCT ON (server_name, instance_id) * FROM job_history WHERE step_id = 0), dec AS (SELECT *, make_timestamp(run_date // 10000, (run_date // 100) % 100, run_date % 100, run_time // 10000, (run_time // 100) % 100, run_time % 100) AS start_time, CAST((run_duration // 10000) * 3600 + ((run_duration // 100) % 100) * 60 + run_duration % 100 AS BIGINT) AS seconds,
  make_timestamp(run_date // 10000, (run_date // 100) % 100, run_date % 100, run_time // 10000, (run_time // 100) % 100, run_time % 100) + to_seconds(CAST((run_duration // 10000) * 3600 + ((run_duration // 100) % 100) * 60 + run_duration % 100 AS BIGINT)) AS end_time FROM runs), fl AS (SELECT d.server_name, d.job_id,
    (SELECT sum(x.seconds) FROM dec x WHERE x.server_name = d.server_name AND x.job_id = d.job_id AND x.end_time = min(d.end_time)) AS first_seconds,
    (SELECT sum(x.seconds) FROM dec x WHERE x.server_name = d.server_name AND x.job_id = d.job_id AND x.end_time = max(d.end_time)) AS last_seconds
  FROM dec d GROUP BY 1, 2)
SELECT server_name, job_id, CAST(first_seconds AS BIGINT) AS first_seconds, CAST(last_seconds AS BIGINT) AS last_seconds,
  CASE WHEN first_seconds = 0 THEN 0.0 ELSE (last_seconds - first_seconds) / first_seconds END AS trend FROM fl
