WITH s AS (
  SELECT s.*, strptime(CAST(next_run_date AS VARCHAR) || lpad(CAST(next_run_time AS VARCHAR), 6, '0'), '%Y%m%d%H%M%S') AS n,
    CAST(strptime(CAST(next_run_date AS VARCHAR), '%Y%m%d') AS DATE) AS d, freq_interval AS i, freq_recurrence_factor AS r,
    active_start_time // 10000 * 3600 + active_start_time // 100 % 100 * 60 + active_start_time % 100 AS first,
    active_end_time // 10000 * 3600 + active_end_time // 100 % 100 * 60 + active_end_time % 100 AS last,
    freq_subday_interval * CASE freq_subday_type WHEN 2 THEN 1 WHEN 4 THEN 60 WHEN 8 THEN 3600 ELSE 0 END AS step
  FROM job_schedules s JOIN agent_jobs j USING (server_name, job_id)
  WHERE s.enabled = 1 AND j.enabled = 1 AND next_run_date > 0
), days AS (
  SELECT CAST(unnest(generate_series(min(d), min(d) + 30, INTERVAL 1 DAY)) AS DATE) AS date FROM s
), kinds AS (
  SELECT date, k, row_number() OVER (PARTITION BY date_trunc('month', date), k ORDER BY date) AS nth,
    row_number() OVER (PARTITION BY date_trunc('month', date), k ORDER BY date DESC) AS nth_last
  FROM (SELECT CAST(unnest(generate_series(date_trunc('month', min(date)), last_day(max(date)), INTERVAL 1 DAY)) AS DATE) AS date FROM days), generate_series(1, 10) g(k)
  WHERE dayofweek(date) + 1 = k OR k = 8 OR (k = 9 AND dayofweek(date) BETWEEN 1 AND 5) OR (k = 10 AND dayofweek(date) IN (0, 6))
), planned AS (
  SELECT s.*, date FROM s JOIN days ON date >= d
  WHERE CASE freq_type
    WHEN 1 THEN date = d
    WHEN 4 THEN (date - d) % nullif(i, 0) = 0
    WHEN 8 THEN (i >> CAST(dayofweek(date) AS INT)) % 2 = 1 AND ((date - CAST(dayofweek(date) AS INT)) - (d - CAST(dayofweek(d) AS INT))) // 7 % nullif(r, 0) = 0
    WHEN 16 THEN day(date) = i AND date_diff('month', d, date) % nullif(r, 0) = 0
    WHEN 32 THEN date_diff('month', d, date) % nullif(r, 0) = 0 AND EXISTS (SELECT 1 FROM kinds k WHERE k.date = days.date AND k.k = i
      AND CASE freq_relative_interval WHEN 1 THEN nth = 1 WHEN 2 THEN nth = 2 WHEN 4 THEN nth = 3 WHEN 8 THEN nth = 4 WHEN 16 THEN nth_last = 1 ELSE false END)
    ELSE false END
), starts AS (
  SELECT server_name, job_id, date, n, unnest(CASE WHEN step > 0 AND last > first THEN generate_series(first, last, step) ELSE [first] END) AS t FROM planned
)
SELECT server_name, date, CAST(t // 3600 AS INTEGER) AS hour, count(*) AS starts, count(DISTINCT job_id) AS jobs
FROM starts WHERE date + to_seconds(t) >= n GROUP BY ALL
