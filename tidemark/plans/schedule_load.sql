SELECT a.server_name, a.schedule_id, a.dependent_jobs, b.scheduled_jobs
FROM (SELECT server_name, schedule_id, count(DISTINCT job_id) AS dependent_jobs FROM job_schedules GROUP BY 1, 2) a
JOIN (SELECT server_name, count(DISTINCT job_id) AS scheduled_jobs FROM job_schedules GROUP BY 1) b ON a.server_name = b.server_name
