-- Sales before which the stock of the SKU in the region had risen.
WITH s AS (
  SELECT order_id, sku_id, region, order_date, stock_on_hand,
         lag(stock_on_hand) OVER (PARTITION BY sku_id, region ORDER BY order_date NULLS FIRST, order_id NULLS FIRST) AS previous_stock
  FROM sku_daily_sales)
SELECT * FROM s WHERE stock_on_hand > previous_stock
