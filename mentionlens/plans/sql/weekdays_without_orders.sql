-- Mondays to Fridays between the first and the last order without an order.
WITH d AS (SELECT DISTINCT CAST(ORDERDATE AS DATE) AS day FROM order_lines WHERE ORDERDATE IS NOT NULL),
s AS (SELECT CAST(unnest(generate_series(min(day), max(day) - 1, INTERVAL 1 DAY)) AS DATE) AS missing_date FROM d)
SELECT missing_date FROM s WHERE isodow(missing_date) < 6 AND missing_date NOT IN (SELECT day FROM d)
