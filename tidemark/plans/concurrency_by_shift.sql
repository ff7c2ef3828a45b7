WITH runs AS (SELECT DISTINCT ON (server_name, instance_id) * FROM job_history WHERE step_id = 0), iv AS (
  SELECT server_name, epoch(make_timestamp(run_date // 10000, (run_date // 100) % 100, run_date % 100, 0, 0, 0))
      + (run_time // 10000) * 3600 + ((run_time // 100) % 100) * 60 + run_time % 100 AS st,
    CAST((run_duration // 10000) * 3600 + ((run_duration // 100) % 100) * 60 + run_duration % 100 AS BIGINT) AS dur FROM runs),
sec AS (SELECT server_name, CAST(unnest(range(CAST(st AS BIGINT), CAST(st + dur + 1 AS BIGINT))) AS BIGINT) AS t FROM iv),
busy AS (SELECT server_name, CAST(to_timestamp(t // 86400 * 86400) AS DATE) AS date, CAST(t % 86400 AS INTEGER) AS second_of_day, count(*) AS running
  FROM sec GROUP BY 1, 2, 3)
SELECT server_name, date, CAST(CASE WHEN second_of_day < 25200 THEN 3 WHEN second_of_day < 55800 THEN 1 ELSE 2 END AS INTEGER) AS shift,
  CAST(sum(running) AS BIGINT) AS total, count(*) AS busy_seconds, sum(running) / count(*) AS mean_running, max(running) AS peak FROM busy GROUP BY 1, 2, 3
