WITH lines AS (
  SELECT DISTINCT line_id, currency, order_date, amount, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_date FROM invoice_lines
), loads AS (
  SELECT load_date, currency, order_date, count(*) AS lines_added FROM lines GROUP BY ALL
)
SELECT * FROM (
  SELECT l.load_date, l.currency, l.order_date,
    (SELECT sum(amount) FROM lines p WHERE p.currency = l.currency AND p.order_date = l.order_date AND p.load_date < l.load_date) AS amount_before,
    (SELECT sum(amount) FROM lines p WHERE p.currency = l.currency AND p.order_date = l.order_date AND p.load_date <= l.load_date) AS amount_after,
    l.lines_added
  FROM loads l
) WHERE amount_before IS NOT NULL
