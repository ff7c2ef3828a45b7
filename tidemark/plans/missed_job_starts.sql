WITH runs AS (
  SELECT DISTINCT server_name, job_id, strptime(CAST(run_date AS VARCHAR) || lpad(CAST(run_time AS VARCHAR), 6, '0'), '%Y%m%d%H%M%S') AS t
  FROM job_history WHERE step_id = 0
), known AS (
  SELECT server_name, CAST(min(t) AS DATE) AS lo, CAST(max(t) AS DATE) AS hi FROM runs GROUP BY ALL
), s AS (
  SELECT s.*, lo, hi, CAST(strptime(CAST(next_run_date AS VARCHAR), '%Y%m%d') AS DATE) AS d, freq_interval AS i, freq_recurrence_factor AS r,
    active_start_time // 10000 * 3600 + active_start_time // 100 % 100 * 60 + active_start_time % 100 AS first,
    active_end_time // 10000 * 3600 + active_end_time // 100 % 100 * 60 + active_end_time % 100 AS last,
    freq_subday_interval * CASE freq_subday_type WHEN 2 THEN 1 WHEN 4 THEN 60 WHEN 8 THEN 3600 ELSE 0 END AS step
  FROM job_schedules s JOIN agent_jobs j USING (server_name, job_id) JOIN known USING (server_name)
  WHERE s.enabled = 1 AND j.enabled = 1 AND next_run_date > 0
), days AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(lo)), last_day(max(hi)), INTERVAL 1 DAY)) AS DATE) AS date FROM known
), kinds AS (
  SELECT date, k, row_number() OVER (PARTITION BY date_trunc('month', date), k ORDER BY date) AS nth,
    row_number() OVER (PARTITION BY date_trunc('month', date), k ORDER BY date DESC) AS nth_last
  FROM days, generate_series(1, 10) g(k)
  WHERE dayofweek(date) + 1 = k OR k = 8 OR (k = 9 AND dayofweek(date) BETWEEN 1 AND 5) OR (k = 10 AND dayofweek(date) IN (0, 6))
), planned AS (
  SELECT s.*, date FROM s JOIN days ON date < d AND date BETWEEN lo AND hi
  WHERE CASE freq_type
    WHEN 4 THEN (d - date) % nullif(i, 0) = 0
    WHEN 8 THEN (i >> CAST(dayofweek(date) AS INT)) % 2 = 1 AND ((d - CAST(dayofweek(d) AS INT)) - (date - CAST(dayofweek(date) AS INT))) // 7 % nullif(r, 0) = 0
    WHEN 16 THEN day(date) = i AND date_diff('month', date, d) % nullif(r, 0) = 0
    WHEN 32 THEN date_diff('month', date, d) % nullif(r, 0) = 0 AND EXISTS (SELECT 1 FROM kinds k WHERE k.date = days.date AND k.k = i
      AND CASE freq_relative_interval WHEN 1 THEN nth = 1 WHEN 2 THEN nth = 2 WHEN 4 THEN nth = 3 WHEN 8 THEN nth = 4 WHEN 16 THEN nth_last = 1 ELSE false END)
    ELSE false END
), starts AS (
  SELECT DISTINCT server_name, job_id, date + to_seconds(unnest(CASE WHEN step > 0 AND last > first THEN generate_series(first, last, step) ELSE [first] END)) AS t
  FROM planned
), n AS (
  SELECT *, lead(t) OVER (PARTITION BY server_name, job_id ORDER BY t) AS next_t FROM starts
), m AS (
  SELECT n.server_name, n.job_id, n.t, min(runs.t) AS run FROM n
  LEFT JOIN runs ON runs.server_name = n.server_name AND runs.job_id = n.job_id AND runs.t >= n.t AND (n.next_t IS NULL OR runs.t < n.next_t)
  GROUP BY ALL
)
SELECT server_name, job_id, CAST(t AS DATE) AS date, count(*) AS planned, count(*) - count(run) AS missed, max(date_diff('second', t, run)) AS max_delay_seconds
FROM m GROUP BY ALL
