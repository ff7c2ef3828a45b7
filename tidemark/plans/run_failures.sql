WITH runs AS (SELECT DISTINCT ON (server_name, instance_id) * FROM job_history WHERE step_id = 0), g AS (SELECT server_name, job_id, count(*) AS runs, count(*) FILTER (WHERE run_status <> 1) AS failures FROM runs GROUP BY 1, 2)
SELECT j.server_name, j.job_id, g.runs, g.failures FROM agent_jobs j LEFT JOIN g ON g.server_name = j.server_name AND g.job_id = j.job_id
