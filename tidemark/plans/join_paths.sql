WITH RECURSIVE t AS (SELECT object_id, name FROM catalog_objects WHERE type = 'U'), k AS (
  SELECT f.constraint_object_id AS c, f.parent_object_id AS child, f.referenced_object_id AS parent,
    string_agg('[' || a.name || '].[' || ca.name || '] = [' || b.name || '].[' || cb.name || ']', ', ' ORDER BY f.constraint_column_id) AS cond,
    count(ca.name) = count(*) AND count(cb.name) = count(*) AS complete
  FROM foreign_key_columns f
  JOIN t a ON a.object_id = f.parent_object_id JOIN t b ON b.object_id = f.referenced_object_id
  LEFT JOIN catalog_columns ca ON ca.object_id = f.parent_object_id AND ca.column_id = f.parent_column_id
  LEFT JOIN catalog_columns cb ON cb.object_id = f.referenced_object_id AND cb.column_id = f.referenced_column_id
  WHERE f.parent_object_id <> f.referenced_object_id GROUP BY ALL
), l AS (
  SELECT c, child AS a, parent AS b, cond FROM k WHERE complete UNION ALL SELECT c, parent, child, cond FROM k WHERE complete
), start AS (
  SELECT parent AS s FROM k WHERE complete GROUP BY parent ORDER BY count(*) DESC, parent LIMIT 1
), dist AS (
  SELECT s AS v, 0 AS d FROM start UNION SELECT l.b, dist.d + 1 FROM dist JOIN l ON l.a = dist.v WHERE dist.d < 60
), nearest AS (
  SELECT v, min(d) AS d FROM dist GROUP BY v
), best AS (
  SELECT DISTINCT ON (n.v) n.v, n.d, l.a, l.c, l.cond FROM nearest n JOIN l ON l.b = n.v JOIN nearest p ON p.v = l.a AND p.d = n.d - 1
  ORDER BY n.v, l.a, l.c
), path AS (
  SELECT v, cond AS p FROM best WHERE d = 1 UNION ALL SELECT b.v, path.p || '; ' || b.cond FROM path JOIN best b ON b.a = path.v
)
SELECT b.v AS object_id, t.name, b.d AS joins, b.a AS previous_id, b.c AS constraint_object_id, path.p AS join_path
FROM best b JOIN path USING (v) JOIN t ON t.object_id = b.v
