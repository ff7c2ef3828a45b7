WITH b AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM invoice_lines),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date, lo FROM b)
SELECT date, CASE WHEN (CASE WHEN date = last_day(date) THEN last_day(CAST(date - INTERVAL 1 MONTH AS DATE)) ELSE CAST(date - INTERVAL 1 MONTH AS DATE) END) >= lo THEN (CASE WHEN date = last_day(date) THEN last_day(CAST(date - INTERVAL 1 MONTH AS DATE)) ELSE CAST(date - INTERVAL 1 MONTH AS DATE) END) END AS month_back_1, CASE WHEN (CASE WHEN date = last_day(date) THEN last_day(CAST(date - INTERVAL 3 MONTH AS DATE)) ELSE CAST(date - INTERVAL 3 MONTH AS DATE) END) >= lo THEN (CASE WHEN date = last_day(date) THEN last_day(CAST(date - INTERVAL 3 MONTH AS DATE)) ELSE CAST(date - INTERVAL 3 MONTH AS DATE) END) END AS month_back_3, CASE WHEN (CASE WHEN date = last_day(date) THEN last_day(CAST(date - INTERVAL 12 MONTH AS DATE)) ELSE CAST(date - INTERVAL 12 MONTH AS DATE) END) >= lo THEN (CASE WHEN date = last_day(date) THEN last_day(CAST(date - INTERVAL 12 MONTH AS DATE)) ELSE CAST(date - INTERVAL 12 MONTH AS DATE) END) END AS month_back_12 FROM days
