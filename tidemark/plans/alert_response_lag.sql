WITH p AS (
  SELECT DISTINCT ON (alert_key) * FROM alert_pulls ORDER BY alert_key, collected_at DESC, pull_id DESC
), t AS (
  SELECT alert_key, server_name, name,
    try_strptime(lpad(CAST(last_occurrence_date AS VARCHAR), 8, '0') || lpad(CAST(last_occurrence_time AS VARCHAR), 6, '0'), '%Y%m%d%H%M%S') AS last_occurrence,
    try_strptime(lpad(CAST(last_response_date AS VARCHAR), 8, '0') || lpad(CAST(last_response_time AS VARCHAR), 6, '0'), '%Y%m%d%H%M%S') AS last_response
  FROM p
)
SELECT *, date_diff('second', last_occurrence, last_response) AS lag_seconds, last_response IS NULL AS never_answered
FROM t WHERE last_occurrence IS NOT NULL
