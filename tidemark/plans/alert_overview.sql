SELECT server_name, id, name, severity, message_id, enabled, occurrence_count,
  CASE WHEN job_id = '00000000-0000-0000-0000-000000000000' THEN NULL ELSE job_id END AS job_id,
  CASE WHEN last_occurrence_date <> 0 THEN make_timestamp(last_occurrence_date // 10000, (last_occurrence_date // 100) % 100, last_occurrence_date % 100, last_occurrence_time // 10000, (last_occurrence_time // 100) % 100, last_occurrence_time % 100) END AS last_occurrence,
  CASE WHEN last_occurrence_date <> 0 THEN make_date(last_occurrence_date // 10000, (last_occurrence_date // 100) % 100, last_occurrence_date % 100) END AS last_occurrence_date,
  CASE WHEN last_occurrence_date <> 0 THEN printf('%02d:%02d:%02d', last_occurrence_time // 10000, (last_occurrence_time // 100) % 100, last_occurrence_time % 100) END AS last_occurrence_time, CASE WHEN last_response_date <> 0 THEN make_timestamp(last_response_date // 10000, (last_response_date // 100) % 100, last_response_date % 100, last_response_time // 10000, (last_response_time // 100) % 100, last_response_time % 100) END AS last_response,
  CASE WHEN last_response_date <> 0 THEN make_date(last_response_date // 10000, (last_response_date // 100) % 100, last_response_date % 100) END AS last_response_date,
  CASE WHEN last_response_date <> 0 THEN printf('%02d:%02d:%02d', last_response_time // 10000, (last_response_time // 100) % 100, last_response_time % 100) END AS last_response_time, CASE WHEN count_reset_date <> 0 THEN make_timestamp(count_reset_date // 10000, (count_reset_date // 100) % 100, count_reset_date % 100, count_reset_time // 10000, (count_reset_time // 100) % 100, count_reset_time % 100) END AS count_reset,
  CASE WHEN count_reset_date <> 0 THEN make_date(count_reset_date // 10000, (count_reset_date // 100) % 100, count_reset_date % 100) END AS count_reset_date,
  CASE WHEN count_reset_date <> 0 THEN printf('%02d:%02d:%02d', count_reset_time // 10000, (count_reset_time // 100) % 100, count_reset_time % 100) END AS count_reset_time
FROM agent_alerts
