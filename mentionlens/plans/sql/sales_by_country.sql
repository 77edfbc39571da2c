-- Total sales and distinct orders per country.
SELECT COUNTRY AS country, CAST(sum(CAST(SALES AS DECIMAL(38,17))) AS DOUBLE) AS total_sales,
       count(DISTINCT ORDERNUMBER) AS orders
FROM order_lines GROUP BY COUNTRY
