-- Orders whose recorded sales are below quantity times price.
WITH t AS (
  SELECT ORDERNUMBER, round(sum(CAST(SALES AS DECIMAL(38, 10))), 2) AS sales_total,
         round(sum(CAST(QUANTITYORDERED * PRICEEACH AS DECIMAL(38, 10))), 2) AS priced_total
  FROM order_lines GROUP BY ORDERNUMBER)
SELECT ORDERNUMBER, CAST(sales_total AS DOUBLE) AS sales_total, CAST(priced_total AS DOUBLE) AS priced_total
FROM t WHERE sales_total < priced_total
