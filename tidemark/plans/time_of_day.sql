WITH runs AS (SELECT DISTINCT ON (server_name, instance_id) * FROM job_history WHERE step_id = 0), s AS (SELECT CAST(range AS INTEGER) AS s FROM range(86400)),
t AS (SELECT s, s // 3600 AS h, (s // 60) % 60 AS mi, s % 60 AS se FROM s)
SELECT h * 10000 + mi * 100 + se AS time_key, h AS hour, mi AS minute, se AS second, h AS hour_key, h * 60 + mi AS minute_key, s + 1 AS second_key,
  CAST(CASE WHEN h % 12 = 0 THEN 12 ELSE h % 12 END AS VARCHAR) || ' ' || CASE WHEN h < 12 THEN 'AM' ELSE 'PM' END AS hour_12_label,
  CASE WHEN h < 12 THEN 'AM' ELSE 'PM' END AS am_pm, printf('%02d:00:00', h) AS hour_text, printf('%02d:%02d:00', h, mi) AS minute_text,
  printf('%02d:%02d:%02d', h, mi, se) AS time_text,
  (SELECT count(*) FROM runs r WHERE r.run_time = h * 10000 + mi * 100 + se) AS runs_started
FROM t
