WITH lines AS (SELECT line_id, any_value(currency) AS currency, any_value(order_date) AS order_date, any_value(product_key) AS product_key,
  any_value(amount) AS amount, any_value(order_qty) AS order_qty, any_value(customer_key) AS customer_key FROM invoice_lines GROUP BY line_id), daily AS (SELECT currency, order_date, year(order_date) AS year, sum(amount) AS daily FROM lines GROUP BY 1, 2)
SELECT currency, CAST(year AS INTEGER) AS year, count(*) AS n, var_samp(CAST(daily AS DOUBLE)) AS var_samp, var_pop(CAST(daily AS DOUBLE)) AS var_pop,
  stddev_samp(CAST(daily AS DOUBLE)) AS stddev_samp, stddev_pop(CAST(daily AS DOUBLE)) AS stddev_pop FROM daily GROUP BY 1, 2
