WITH v AS (
  SELECT * FROM job_history
  WHERE run_date >= 10000101 AND try_strptime(CAST(run_date AS VARCHAR), '%Y%m%d') IS NOT NULL
    AND run_time >= 0 AND run_time // 10000 < 24 AND (run_time // 100) % 100 < 60 AND run_time % 100 < 60
    AND run_duration >= 0 AND (run_duration // 100) % 100 < 60 AND run_duration % 100 < 60
    AND run_status BETWEEN 0 AND 4 AND step_id >= 0
), latest AS (
  SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY server_name, instance_id ORDER BY collected_at DESC) = 1
)
SELECT server_name, instance_id, job_id, step_id, step_name, sql_message_id, sql_severity, message, run_status, run_date, run_time,
  run_duration, retries_attempted, collected_at,
  make_timestamp(run_date // 10000, (run_date // 100) % 100, run_date % 100, run_time // 10000, (run_time // 100) % 100, run_time % 100) AS start_time,
  CAST((run_duration // 10000) * 3600 + ((run_duration // 100) % 100) * 60 + run_duration % 100 AS BIGINT) AS duration_seconds,
  make_timestamp(run_date // 10000, (run_date // 100) % 100, run_date % 100, run_time // 10000, (run_time // 100) % 100, run_time % 100)
    + to_seconds(CAST((run_duration // 10000) * 3600 + ((run_duration // 100) % 100) * 60 + run_duration % 100 AS BIGINT)) AS end_time
FROM latest
