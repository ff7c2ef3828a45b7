WITH g AS (SELECT server_name, category_name, count(*) AS jobs, sum(CAST((last_run_duration // 10000) * 3600 + ((last_run_duration // 100) % 100) * 60 + last_run_duration % 100 AS BIGINT)) AS last_run_seconds FROM agent_jobs GROUP BY 1, 2)
SELECT server_name, category_name, jobs, CAST(last_run_seconds AS BIGINT) AS last_run_seconds, CASE WHEN last_run_seconds IS NULL OR CAST(ceil(last_run_seconds) AS BIGINT) = 0 THEN NULL ELSE (CASE WHEN CAST(ceil(last_run_seconds) AS BIGINT) // 86400 = 1 THEN '1 day ' WHEN CAST(ceil(last_run_seconds) AS BIGINT) // 86400 > 1 THEN CAST(CAST(ceil(last_run_seconds) AS BIGINT) // 86400 AS VARCHAR) || ' days ' ELSE '' END) || printf('%02d:%02d:%02d', (CAST(ceil(last_run_seconds) AS BIGINT) % 86400) // 3600, (CAST(ceil(last_run_seconds) AS BIGINT) % 3600) // 60, CAST(ceil(last_run_seconds) AS BIGINT) % 60) END AS last_run_text FROM g
