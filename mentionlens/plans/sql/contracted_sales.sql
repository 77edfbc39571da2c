-- Sales under the schema contract: the second batch adds delivery_day.
SELECT sale_id, customer_id, product_id, sale_date, quantity, price, delivered_at, CAST(NULL AS DATE) AS delivery_day
FROM sales_feed WHERE delivered_at < TIMESTAMP '2025-07-01 00:00:00'
UNION ALL
SELECT sale_id, customer_id, product_id, sale_date, quantity, price, delivered_at, CAST(delivered_at AS DATE)
FROM sales_feed WHERE delivered_at >= TIMESTAMP '2025-07-01 00:00:00'
