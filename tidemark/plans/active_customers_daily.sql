WITH bought AS (SELECT DISTINCT currency, customer_key, order_date FROM invoice_lines), days AS (
  SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS date FROM bought
)
SELECT c.currency, d.date, count(DISTINCT b.customer_key) AS customers
FROM (SELECT DISTINCT currency FROM bought) c CROSS JOIN days d
LEFT JOIN bought b ON b.currency = c.currency AND b.order_date BETWEEN d.date - 364 AND d.date
GROUP BY ALL
