-- Sale dates from 2025-07-01 on, by the weeks and months until then.
WITH d AS (SELECT DISTINCT sale_date FROM sales_feed WHERE sale_date >= DATE '2025-07-01'),
a AS (
  SELECT sale_date, CAST(date_diff('day', DATE '2025-06-30', CAST(date_trunc('week', sale_date) AS DATE)) // 7 AS INTEGER) AS weeks_away,
         CAST(12 * (year(sale_date) - 2025) + month(sale_date) - 7 AS INTEGER) AS months_away
  FROM d)
SELECT *, weeks_away = 1 AS is_next_week, months_away = 1 AS is_next_month,
       CAST(month(sale_date) AS INTEGER) AS month_number, monthname(sale_date) AS month_name
FROM a
