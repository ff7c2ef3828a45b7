WITH grid AS (SELECT s.server_name, c.category_id, c.category_name
  FROM (SELECT DISTINCT server_name FROM agent_alerts) s, (SELECT DISTINCT category_id, category_name FROM agent_alerts) c)
SELECT g.server_name, g.category_id, g.category_name, count(a.id) AS alerts, CAST(coalesce(sum(a.occurrence_count), 0) AS BIGINT) AS occurrences
FROM grid g LEFT JOIN agent_alerts a ON a.server_name = g.server_name AND a.category_id = g.category_id AND a.category_name = g.category_name
GROUP BY 1, 2, 3
