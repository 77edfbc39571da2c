-- Sales of each SKU and region with and without a promotion.
WITH m AS (
  SELECT sku_id, upper(regexp_replace(region, '^\s+|\s+$', '', 'g')) AS region,
         count(*) FILTER (promo_flag = 1) AS promo_orders, count(*) FILTER (promo_flag = 0) AS regular_orders,
         avg(sales) FILTER (promo_flag = 1) AS avg_promo_sales, avg(sales) FILTER (promo_flag = 0) AS avg_regular_sales,
         avg(discount) FILTER (promo_flag = 1) AS avg_discount,
         first(stock_on_hand ORDER BY order_date DESC NULLS LAST, order_id DESC NULLS LAST, stock_on_hand DESC)
           FILTER (stock_on_hand IS NOT NULL) AS stock_left
  FROM sku_daily_sales GROUP BY ALL)
SELECT *, (avg_promo_sales - avg_regular_sales) * 100 / nullif(avg_regular_sales, 0) AS uplift_pct FROM m
