WITH runs AS (
  SELECT DISTINCT server_name, instance_id, job_id, epoch(strptime(CAST(run_date AS VARCHAR) || lpad(CAST(run_time AS VARCHAR), 6, '0'), '%Y%m%d%H%M%S')) AS a,
    a + run_duration // 10000 * 3600 + run_duration // 100 % 100 * 60 + run_duration % 100 AS b
  FROM job_history WHERE step_id = 0
), p AS (
  SELECT x.server_name, x.job_id AS job_a, y.job_id AS job_b, greatest(x.a, y.a) AS f, least(x.b, y.b) AS t
  FROM runs x JOIN runs y ON y.server_name = x.server_name AND x.job_id < y.job_id AND x.a <= y.b AND y.a <= x.b
), s AS (
  SELECT server_name, job_a, job_b, count(*) AS n FROM (
    SELECT DISTINCT server_name, job_a, job_b, unnest(generate_series(CAST(f AS BIGINT), CAST(t AS BIGINT))) AS second FROM p
  ) GROUP BY ALL
)
SELECT s.server_name, s.job_a, s.job_b, a.name AS name_a, b.name AS name_b, s.n AS clash_seconds,
  (SELECT count(*) FROM p WHERE p.server_name = s.server_name AND p.job_a = s.job_a AND p.job_b = s.job_b) AS run_pairs
FROM s LEFT JOIN agent_jobs a ON a.server_name = s.server_name AND a.job_id = s.job_a
LEFT JOIN agent_jobs b ON b.server_name = s.server_name AND b.job_id = s.job_b
