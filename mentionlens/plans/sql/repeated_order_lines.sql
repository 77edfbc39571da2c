-- (order, line) pairs landed more than once.
SELECT ORDERNUMBER, ORDERLINENUMBER, count(*) AS copies FROM order_lines
WHERE NOT (ORDERNUMBER IS NULL AND ORDERLINENUMBER IS NULL)
GROUP BY ORDERNUMBER, ORDERLINENUMBER HAVING count(*) > 1
