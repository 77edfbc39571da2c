-- Age of each sale date relative to 2026-01-05.
WITH d AS (SELECT DISTINCT sale_date FROM sales_feed WHERE sale_date IS NOT NULL)
SELECT sale_date, CAST(DATE '2026-01-05' - sale_date AS INTEGER) AS days_ago,
       CAST((CAST(date_trunc('week', DATE '2026-01-05') AS DATE) - CAST(date_trunc('week', sale_date) AS DATE)) / 7 AS INTEGER) AS weeks_ago,
       CAST(12 * (2026 - year(sale_date)) + 1 - month(sale_date) AS INTEGER) AS months_ago,
       sale_date = DATE '2026-01-04' AS is_yesterday, sale_date = DATE '2026-01-05' AS is_today,
       sale_date = DATE '2026-01-06' AS is_tomorrow,
       CAST(date_trunc('week', sale_date) AS DATE) = DATE '2025-12-29' AS is_last_week,
       CAST(date_trunc('month', sale_date) AS DATE) = DATE '2025-12-01' AS is_last_month,
       monthname(sale_date) AS month_name
FROM d
