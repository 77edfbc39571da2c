-- Products whose total quantity is beyond three standard deviations.
WITH t AS (SELECT product_id, sum(quantity) AS total FROM sales_feed GROUP BY product_id HAVING sum(quantity) IS NOT NULL),
s AS (SELECT CAST(sum(CAST(total AS DECIMAL(38,17))) AS DOUBLE) / count(total) AS m, stddev_samp(total) AS s FROM t)
SELECT product_id, CAST(total AS BIGINT) AS total, m, s FROM t, s WHERE abs(total - m) > 3 * s
