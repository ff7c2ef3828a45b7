WITH lines AS (SELECT line_id, any_value(currency) AS currency, any_value(order_date) AS order_date, any_value(product_key) AS product_key,
  any_value(amount) AS amount, any_value(order_qty) AS order_qty, any_value(customer_key) AS customer_key FROM invoice_lines GROUP BY line_id), c AS (SELECT product_key, order_qty, count(*) AS n FROM lines GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product_key ORDER BY n DESC, order_qty) AS rk FROM c)
SELECT product_key, order_qty AS mode_qty, n AS mode_count FROM r WHERE rk = 1
