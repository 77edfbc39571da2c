-- Order lines whose status is outside the accepted set (NULL fails).
SELECT ORDERNUMBER, ORDERLINENUMBER, STATUS FROM order_lines
WHERE STATUS IS NULL OR STATUS NOT IN ('Shipped', 'Resolved', 'Cancelled')
