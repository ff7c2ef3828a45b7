WITH runs AS (
  SELECT DISTINCT ON (server_name, instance_id) *,
    make_timestamp(run_date // 10000, (run_date // 100) % 100, run_date % 100, run_time // 10000, (run_time // 100) % 100, run_time % 100) AS start_time
  FROM job_history WHERE step_id = 0
), r AS (
  SELECT *, run_status = 0 AS failed,
    row_number() OVER (PARTITION BY server_name, job_id ORDER BY start_time, instance_id)
      - row_number() OVER (PARTITION BY server_name, job_id, run_status = 0 ORDER BY start_time, instance_id) AS island
  FROM runs
), islands AS (
  SELECT server_name, job_id, island, count(*) AS len, min(start_time) AS began FROM r WHERE failed GROUP BY 1, 2, 3
), best AS (
  SELECT server_name, job_id, len AS longest_streak, began AS streak_start FROM islands
  QUALIFY row_number() OVER (PARTITION BY server_name, job_id ORDER BY len DESC, began) = 1
), totals AS (
  SELECT server_name, job_id, count(*) AS runs, count(*) FILTER (WHERE run_status = 0) AS failed_runs FROM runs GROUP BY 1, 2
)
SELECT t.server_name, t.job_id, t.runs, t.failed_runs, CAST(coalesce(b.longest_streak, 0) AS BIGINT) AS longest_streak, b.streak_start
FROM totals t LEFT JOIN best b ON b.server_name = t.server_name AND b.job_id = t.job_id
