-- Days between the first and last sale date with no sale.
WITH b AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM sales_feed),
days AS (SELECT CAST(d AS DATE) AS missing_date FROM b, range(b.lo, b.hi, INTERVAL 1 DAY) r(d))
SELECT missing_date FROM days WHERE missing_date NOT IN (SELECT sale_date FROM sales_feed WHERE sale_date IS NOT NULL)
