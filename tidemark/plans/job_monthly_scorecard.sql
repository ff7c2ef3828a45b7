WITH runs AS (SELECT DISTINCT ON (server_name, instance_id) * FROM job_history WHERE step_id = 0), dec AS (SELECT *, make_timestamp(run_date // 10000, (run_date // 100) % 100, run_date % 100, run_time // 10000, (run_time // 100) % 100, run_time % 100) AS start_time, CAST((run_duration // 10000) * 3600 + ((run_duration // 100) % 100) * 60 + run_duration % 100 AS BIGINT) AS seconds,
  make_timestamp(run_date // 10000, (run_date // 100) % 100, run_date % 100, run_time // 10000, (run_time // 100) % 100, run_time % 100) + to_seconds(CAST((run_duration // 10000) * 3600 + ((run_duration // 100) % 100) * 60 + run_duration % 100 AS BIGINT)) AS end_time FROM runs), g AS (
  SELECT server_name, job_id, make_date(run_date // 10000, (run_date // 100) % 100, 1) AS month, count(*) AS runs,
    count(*) - count(*) FILTER (WHERE run_status = 1) AS failures, avg(seconds) AS mean_seconds, max(seconds) AS max_seconds, sum(seconds) AS total
  FROM dec GROUP BY 1, 2, 3)
SELECT g.server_name, g.job_id, g.month, j.name AS job_name, g.runs, g.failures, g.failures / g.runs AS failure_rate, g.mean_seconds, g.max_seconds,
  CASE WHEN g.total IS NULL OR CAST(ceil(g.total) AS BIGINT) = 0 THEN NULL ELSE (CASE WHEN CAST(ceil(g.total) AS BIGINT) // 86400 = 1 THEN '1 day ' WHEN CAST(ceil(g.total) AS BIGINT) // 86400 > 1 THEN CAST(CAST(ceil(g.total) AS BIGINT) // 86400 AS VARCHAR) || ' days ' ELSE '' END) || printf('%02d:%02d:%02d', (CAST(ceil(g.total) AS BIGINT) % 86400) // 3600, (CAST(ceil(g.total) AS BIGINT) % 3600) // 60, CAST(ceil(g.total) AS BIGINT) % 60) END AS total_text
FROM g LEFT JOIN agent_jobs j ON j.server_name = g.server_name AND j.job_id = g.job_id
