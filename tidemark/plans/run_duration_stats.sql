WITH runs AS (SELECT DISTINCT ON (server_name, instance_id) * FROM job_history WHERE step_id = 0), dec AS (SELECT *, make_timestamp(run_date // 10000, (run_date // 100) % 100, run_date % 100, run_time // 10000, (run_time // 100) % 100, run_time % 100) AS start_time, CAST((run_duration // 10000) * 3600 + ((run_duration // 100) % 100) * 60 + run_duration % 100 AS BIGINT) AS seconds,
  make_timestamp(run_date // 10000, (run_date // 100) % 100, run_date % 100, run_time // 10000, (run_time // 100) % 100, run_time % 100) + to_seconds(CAST((run_duration // 10000) * 3600 + ((run_duration // 100) % 100) * 60 + run_duration % 100 AS BIGINT)) AS end_time FROM runs), g AS (
  SELECT server_name, job_id, count(*) AS runs, sum(seconds) AS total, avg(seconds) AS mean, min(seconds) AS min, max(seconds) AS max FROM dec GROUP BY 1, 2)
SELECT server_name, job_id, runs, CAST(total AS BIGINT) AS total, mean, min, max,
  CASE WHEN total IS NULL OR CAST(ceil(total) AS BIGINT) = 0 THEN NULL ELSE (CASE WHEN CAST(ceil(total) AS BIGINT) // 86400 = 1 THEN '1 day ' WHEN CAST(ceil(total) AS BIGINT) // 86400 > 1 THEN CAST(CAST(ceil(total) AS BIGINT) // 86400 AS VARCHAR) || ' days ' ELSE '' END) || printf('%02d:%02d:%02d', (CAST(ceil(total) AS BIGINT) % 86400) // 3600, (CAST(ceil(total) AS BIGINT) % 3600) // 60, CAST(ceil(total) AS BIGINT) % 60) END AS total_text, CASE WHEN mean IS NULL OR CAST(ceil(mean) AS BIGINT) = 0 THEN NULL ELSE (CASE WHEN CAST(ceil(mean) AS BIGINT) // 86400 = 1 THEN '1 day ' WHEN CAST(ceil(mean) AS BIGINT) // 86400 > 1 THEN CAST(CAST(ceil(mean) AS BIGINT) // 86400 AS VARCHAR) || ' days ' ELSE '' END) || printf('%02d:%02d:%02d', (CAST(ceil(mean) AS BIGINT) % 86400) // 3600, (CAST(ceil(mean) AS BIGINT) % 3600) // 60, CAST(ceil(mean) AS BIGINT) % 60) END AS mean_text, CASE WHEN min IS NULL OR CAST(ceil(min) AS BIGINT) = 0 THEN NULL ELSE (CASE WHEN CAST(ceil(min) AS BIGINT) // 86400 = 1 THEN '1 day ' WHEN CAST(ceil(min) AS BIGINT) // 86400 > 1 THEN CAST(CAST(ceil(min) AS BIGINT) // 86400 AS VARCHAR) || ' days ' ELSE '' END) || printf('%02d:%02d:%02d', (CAST(ceil(min) AS BIGINT) % 86400) // 3600, (CAST(ceil(min) AS BIGINT) % 3600) // 60, CAST(ceil(min) AS BIGINT) % 60) END AS min_text, CASE WHEN max IS NULL OR CAST(ceil(max) AS BIGINT) = 0 THEN NULL ELSE (CASE WHEN CAST(ceil(max) AS BIGINT) // 86400 = 1 THEN '1 day ' WHEN CAST(ceil(max) AS BIGINT) // 86400 > 1 THEN CAST(CAST(ceil(max) AS BIGINT) // 86400 AS VARCHAR) || ' days ' ELSE '' END) || printf('%02d:%02d:%02d', (CAST(ceil(max) AS BIGINT) % 86400) // 3600, (CAST(ceil(max) AS BIGINT) % 3600) // 60, CAST(ceil(max) AS BIGINT) % 60) END AS max_text FROM g
