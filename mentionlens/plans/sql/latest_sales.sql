-- Every sale at its latest delivery, with the number of its deliveries.
SELECT DISTINCT sale_id, customer_id, product_id, sale_date, quantity, price,
       CAST(quantity AS DOUBLE) * price AS total_amount, delivered_at,
       (SELECT count(DISTINCT d.delivered_at) FROM sales_feed d WHERE d.sale_id = f.sale_id) AS deliveries
FROM sales_feed f
QUALIFY rank() OVER (PARTITION BY sale_id ORDER BY delivered_at DESC) = 1
