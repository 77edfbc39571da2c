-- Order lines priced above their list price.
SELECT ORDERNUMBER, ORDERLINENUMBER, MSRP, PRICEEACH FROM order_lines WHERE MSRP < PRICEEACH
