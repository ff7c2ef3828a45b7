SELECT server_name, job_id, schedule_id,
  CASE WHEN next_run_date <> 0 THEN next_run_date END AS next_date_key,
  CASE WHEN next_run_date <> 0 THEN make_date(next_run_date // 10000, (next_run_date // 100) % 100, next_run_date % 100) END AS next_date,
  CASE WHEN next_run_date <> 0 THEN printf('%02d:%02d:%02d', next_run_time // 10000, (next_run_time // 100) % 100, next_run_time % 100) END AS next_time,
  CASE WHEN next_run_date <> 0 THEN make_timestamp(next_run_date // 10000, (next_run_date // 100) % 100, next_run_date % 100, next_run_time // 10000, (next_run_time // 100) % 100, next_run_time % 100) END AS next_run
FROM job_schedules
