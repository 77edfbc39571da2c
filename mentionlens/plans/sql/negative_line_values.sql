-- Sales rows with a negative quantity times price.
SELECT sale_id, quantity, price, sale_date, delivered_at FROM sales_feed
WHERE NOT coalesce(quantity * price >= 0, true)
