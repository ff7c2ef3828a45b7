WITH pulls AS (
  SELECT server_name, collected_at, row_number() OVER (PARTITION BY server_name ORDER BY collected_at) AS n
  FROM (SELECT DISTINCT server_name, collected_at FROM alert_pulls)
), shown AS (
  SELECT DISTINCT ON (server_name, alert_key, collected_at) * FROM alert_pulls ORDER BY server_name, alert_key, collected_at, pull_id DESC
), s AS (
  SELECT server_name, alert_key, n, name, occurrence_count,
    try_strptime(lpad(CAST(last_occurrence_date AS VARCHAR), 8, '0') || lpad(CAST(last_occurrence_time AS VARCHAR), 6, '0'), '%Y%m%d%H%M%S') AS last_occurrence,
    try_strptime(lpad(CAST(last_response_date AS VARCHAR), 8, '0') || lpad(CAST(last_response_time AS VARCHAR), 6, '0'), '%Y%m%d%H%M%S') AS last_response
  FROM shown JOIN pulls USING (server_name, collected_at)
), f AS (
  SELECT s.*, NOT EXISTS (
    SELECT 1 FROM s b WHERE b.server_name = s.server_name AND b.alert_key = s.alert_key AND b.n = s.n - 1 AND b.name = s.name
      AND b.occurrence_count = s.occurrence_count AND b.last_occurrence IS NOT DISTINCT FROM s.last_occurrence
      AND b.last_response IS NOT DISTINCT FROM s.last_response) AS starts
  FROM s
), g AS (
  SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY server_name, alert_key ORDER BY n) AS period FROM f
), p AS (
  SELECT server_name, alert_key, min(n) AS a, max(n) AS z, any_value(name) AS name, any_value(occurrence_count) AS occurrence_count,
    any_value(last_occurrence) AS last_occurrence, any_value(last_response) AS last_response
  FROM g GROUP BY server_name, alert_key, period
)
SELECT p.server_name, alert_key, f.collected_at AS valid_from, t.collected_at AS valid_to, name, occurrence_count, last_occurrence, last_response
FROM p JOIN pulls f ON f.server_name = p.server_name AND f.n = a LEFT JOIN pulls t ON t.server_name = p.server_name AND t.n = z + 1
