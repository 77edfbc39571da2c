-- The five product codes with the highest revenue.
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_code) AS INTEGER) AS rank_no, product_code, revenue, lines
FROM (SELECT PRODUCTCODE AS product_code, CAST(sum(CAST(SALES AS DECIMAL(38,17))) AS DOUBLE) AS revenue, count(*) AS lines
      FROM order_lines GROUP BY PRODUCTCODE)
ORDER BY revenue DESC, product_code LIMIT 5
