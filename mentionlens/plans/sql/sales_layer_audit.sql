-- The ten declared checks of the sales layers.
WITH silver AS (SELECT *, QUANTITYORDERED * PRICEEACH AS total_price FROM order_lines WHERE STATUS IS NOT NULL),
gold AS ({product_line_summary}),
r AS (
    SELECT 'bronze_orders' AS model, 'order_id' AS column_name, 'unique' AS check_name,
           (SELECT count(*) FROM (SELECT ORDERNUMBER FROM order_lines WHERE ORDERNUMBER IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'bronze_orders', 'order_id', 'not_null', (SELECT count(*) FROM order_lines WHERE ORDERNUMBER IS NULL)
    UNION ALL SELECT 'silver_orders', 'order_id', 'unique',
           (SELECT count(*) FROM (SELECT ORDERNUMBER FROM silver WHERE ORDERNUMBER IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'silver_orders', 'order_id', 'not_null', (SELECT count(*) FROM silver WHERE ORDERNUMBER IS NULL)
    UNION ALL SELECT 'silver_orders', 'total_price', 'not_null', (SELECT count(*) FROM silver WHERE total_price IS NULL)
    UNION ALL SELECT 'gold_orders_summary', 'product_line', 'unique',
           (SELECT count(*) FROM (SELECT product_line FROM gold WHERE product_line IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'gold_orders_summary', 'product_line', 'not_null', (SELECT count(*) FROM gold WHERE product_line IS NULL)
    UNION ALL SELECT 'gold_orders_summary', 'total_revenue', 'not_null', (SELECT count(*) FROM gold WHERE total_revenue IS NULL)
    UNION ALL SELECT 'gold_orders_summary', 'total_revenue', 'expression_is_true', (SELECT count(*) FROM gold WHERE total_revenue < 0)
    UNION ALL SELECT 'gold_orders_summary', 'avg_order_value', 'not_null', (SELECT count(*) FROM gold WHERE avg_order_value IS NULL)
)
SELECT model, column_name, check_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM r
