WITH lines AS (SELECT line_id, any_value(currency) AS currency, any_value(order_date) AS order_date, any_value(product_key) AS product_key,
  any_value(amount) AS amount, any_value(order_qty) AS order_qty, any_value(customer_key) AS customer_key FROM invoice_lines GROUP BY line_id)
SELECT l.currency, CAST(date_trunc('month', l.order_date) AS DATE) AS month,
  count(DISTINCT p.product_group) + max(CASE WHEN p.product_group IS NULL THEN 1 ELSE 0 END) AS groups
FROM lines l LEFT JOIN products p ON p.product_key = l.product_key GROUP BY 1, 2
