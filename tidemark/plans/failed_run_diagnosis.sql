WITH h AS (
  SELECT DISTINCT ON (server_name, instance_id) * FROM job_history
), o AS (
  SELECT *, lag(instance_id, 1, -1) OVER (PARTITION BY server_name, job_id ORDER BY instance_id) AS previous
  FROM h WHERE step_id = 0
), s AS (
  SELECT o.server_name, o.instance_id, count(*) FILTER (h.run_status = 2) AS retries,
    max(h.instance_id) FILTER (h.run_status = 0) AS failed
  FROM o JOIN h ON h.server_name = o.server_name AND h.job_id = o.job_id AND h.step_id > 0
    AND h.instance_id < o.instance_id AND h.instance_id > o.previous
  WHERE o.run_status = 0 GROUP BY ALL
)
SELECT o.server_name, o.instance_id, o.job_id, j.name AS job_name,
  try_strptime(lpad(CAST(o.run_date AS VARCHAR), 8, '0') || lpad(CAST(o.run_time AS VARCHAR), 6, '0'), '%Y%m%d%H%M%S') AS start_time,
  f.step_id AS failed_step_id, f.step_name AS failed_step_name, f.message, coalesce(s.retries, 0) AS retries
FROM o
LEFT JOIN s USING (server_name, instance_id)
LEFT JOIN h f ON f.server_name = o.server_name AND f.instance_id = s.failed
LEFT JOIN agent_jobs j ON j.server_name = o.server_name AND j.job_id = o.job_id
WHERE o.run_status = 0
