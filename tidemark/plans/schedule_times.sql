WITH s AS (SELECT DISTINCT ON (server_name, schedule_id) * FROM job_schedules),
t AS (SELECT *, CASE freq_subday_type WHEN 2 THEN 'Every ' || CAST(freq_subday_interval AS VARCHAR) || ' seconds'
  WHEN 4 THEN 'Every ' || CAST(freq_subday_interval AS VARCHAR) || ' minutes' WHEN 8 THEN 'Every ' || CAST(freq_subday_interval AS VARCHAR) || ' hours' ELSE 'Once' END AS subday,
  ((active_start_time // 10000) * 3600 + ((active_start_time // 100) % 100) * 60 + active_start_time % 100 + 60) % 86400 AS e FROM s)
SELECT server_name, schedule_id, schedule_name || ' (' || CAST(schedule_id AS VARCHAR) || ')' AS label, subday,
  active_start_time AS start_key, printf('%02d:%02d:%02d', active_start_time // 10000, (active_start_time // 100) % 100, active_start_time % 100) AS start_time,
  CASE WHEN subday = 'Once' THEN printf('%02d:%02d:%02d', e // 3600, (e // 60) % 60, e % 60) ELSE printf('%02d:%02d:%02d', active_end_time // 10000, (active_end_time // 100) % 100, active_end_time % 100) END AS end_time
FROM t
