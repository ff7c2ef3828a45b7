WITH snaps AS (SELECT account_id, snapshot_date, sum(balance) AS balance FROM (SELECT DISTINCT * FROM account_balances) GROUP BY 1, 2),
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(snapshot_date)), date_trunc('month', max(snapshot_date)), INTERVAL 1 MONTH)) AS DATE) AS month FROM snaps),
grid AS (SELECT a.account_id, m.month, last_day(m.month) AS month_end FROM (SELECT DISTINCT account_id FROM snaps) a, months m)
SELECT g.account_id, g.month, s.balance AS closing FROM grid g LEFT JOIN snaps s ON s.account_id = g.account_id AND s.snapshot_date = g.month_end
