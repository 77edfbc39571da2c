-- Gold sales layer: per product line over lines with a status.
SELECT PRODUCTLINE AS product_line, count(DISTINCT ORDERNUMBER) AS total_orders,
       CAST(sum(QUANTITYORDERED) AS BIGINT) AS total_quantity,
       CAST(sum(CAST(QUANTITYORDERED * PRICEEACH AS DECIMAL(38,17))) AS DOUBLE) AS total_revenue,
       round(CAST(sum(CAST(QUANTITYORDERED * PRICEEACH AS DECIMAL(38,17))) AS DOUBLE)
             / count(QUANTITYORDERED * PRICEEACH) * 100) / 100 AS avg_order_value
FROM order_lines WHERE STATUS IS NOT NULL GROUP BY PRODUCTLINE
