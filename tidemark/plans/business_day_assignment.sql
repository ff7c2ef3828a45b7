WITH lines AS (SELECT DISTINCT ON (line_id) line_id, loaded_at FROM invoice_lines),
cand AS (SELECT line_id, loaded_at, CAST(unnest([CAST(timezone('UTC', loaded_at) AS DATE) - 1, CAST(timezone('UTC', loaded_at) AS DATE), CAST(timezone('UTC', loaded_at) AS DATE) + 1]) AS DATE) AS d FROM lines),
bounds AS (SELECT *,
  d + 0 AS d0, d + 1 AS d1 FROM cand),
off AS (SELECT *,
  -6 + CASE WHEN d0 BETWEEN
      make_date(year(d0), 3, 1) + CAST((7 - dayofweek(make_date(year(d0), 3, 1))) % 7 AS INTEGER) + 7
      AND make_date(year(d0), 11, 1) + CAST((7 - dayofweek(make_date(year(d0), 11, 1))) % 7 AS INTEGER) THEN 1 ELSE 0 END AS o0,
  -6 + CASE WHEN d1 BETWEEN
      make_date(year(d1), 3, 1) + CAST((7 - dayofweek(make_date(year(d1), 3, 1))) % 7 AS INTEGER) + 7
      AND make_date(year(d1), 11, 1) + CAST((7 - dayofweek(make_date(year(d1), 11, 1))) % 7 AS INTEGER) THEN 1 ELSE 0 END AS o1
  FROM bounds),
b AS (SELECT line_id, loaded_at, d AS business_date,
  timezone('UTC', CAST(d0 AS TIMESTAMP) - to_hours(o0)) AS utc_day_start,
  timezone('UTC', CAST(d1 AS TIMESTAMP) - to_hours(o1)) AS utc_day_end FROM off)
SELECT line_id, loaded_at, business_date, utc_day_start, utc_day_end FROM b WHERE loaded_at >= utc_day_start AND loaded_at < utc_day_end
