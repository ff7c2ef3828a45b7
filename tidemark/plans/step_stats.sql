WITH stepr AS (SELECT DISTINCT ON (server_name, instance_id) * FROM job_history WHERE step_id > 0), dec AS (SELECT *, make_timestamp(run_date // 10000, (run_date // 100) % 100, run_date % 100, run_time // 10000, (run_time // 100) % 100, run_time % 100) AS start_time, CAST((run_duration // 10000) * 3600 + ((run_duration // 100) % 100) * 60 + run_duration % 100 AS BIGINT) AS seconds,
  make_timestamp(run_date // 10000, (run_date // 100) % 100, run_date % 100, run_time // 10000, (run_time // 100) % 100, run_time % 100) + to_seconds(CAST((run_duration // 10000) * 3600 + ((run_duration // 100) % 100) * 60 + run_duration % 100 AS BIGINT)) AS end_time FROM stepr), fl AS (SELECT d.server_name, d.job_id,
    (SELECT sum(x.seconds) FROM dec x WHERE x.server_name = d.server_name AND x.job_id = d.job_id AND x.end_time = min(d.end_time)) AS first_seconds,
    (SELECT sum(x.seconds) FROM dec x WHERE x.server_name = d.server_name AND x.job_id = d.job_id AND x.end_time = max(d.end_time)) AS last_seconds
  FROM dec d GROUP BY 1, 2), g AS (
  SELECT server_name, job_id, sum(seconds) AS total_seconds, count(DISTINCT step_id) AS distinct_steps, count(*) AS executions,
    count(*) - count(*) FILTER (WHERE run_status = 1) AS failures FROM dec GROUP BY 1, 2)
SELECT g.server_name, g.job_id, CAST(fl.first_seconds AS BIGINT) AS first_seconds, CAST(fl.last_seconds AS BIGINT) AS last_seconds,
  CAST(g.total_seconds AS BIGINT) AS total_seconds, CASE WHEN g.total_seconds IS NULL OR CAST(ceil(g.total_seconds) AS BIGINT) = 0 THEN NULL ELSE (CASE WHEN CAST(ceil(g.total_seconds) AS BIGINT) // 86400 = 1 THEN '1 day ' WHEN CAST(ceil(g.total_seconds) AS BIGINT) // 86400 > 1 THEN CAST(CAST(ceil(g.total_seconds) AS BIGINT) // 86400 AS VARCHAR) || ' days ' ELSE '' END) || printf('%02d:%02d:%02d', (CAST(ceil(g.total_seconds) AS BIGINT) % 86400) // 3600, (CAST(ceil(g.total_seconds) AS BIGINT) % 3600) // 60, CAST(ceil(g.total_seconds) AS BIGINT) % 60) END AS total_text, g.distinct_steps, g.executions, g.failures
FROM g JOIN fl ON fl.server_name = g.server_name AND fl.job_id = g.job_id
