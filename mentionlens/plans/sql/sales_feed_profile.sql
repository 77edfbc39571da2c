-- Profile of every column of the sales feed.
SELECT column_name, null_count, non_null_count, mean, stddev, min, p25, p50, p75, max, min_time, max_time FROM (
    SELECT 0 AS pos, 'sale_id' AS column_name, count(*) - count(sale_id) AS null_count, count(sale_id) AS non_null_count,
           CAST(sum(CAST(sale_id AS DECIMAL(38,17))) AS DOUBLE) / count(sale_id) AS mean, stddev_samp(sale_id) AS stddev,
           CAST(min(sale_id) AS DOUBLE) AS min, quantile_cont(sale_id, 0.25) AS p25, quantile_cont(sale_id, 0.5) AS p50,
           quantile_cont(sale_id, 0.75) AS p75, CAST(max(sale_id) AS DOUBLE) AS max,
           CAST(NULL AS TIMESTAMP) AS min_time, CAST(NULL AS TIMESTAMP) AS max_time FROM sales_feed
    UNION ALL
    SELECT 1, 'customer_id', count(*) - count(customer_id), count(customer_id),
           CAST(sum(CAST(customer_id AS DECIMAL(38,17))) AS DOUBLE) / count(customer_id), stddev_samp(customer_id),
           min(customer_id), quantile_cont(customer_id, 0.25), quantile_cont(customer_id, 0.5),
           quantile_cont(customer_id, 0.75), max(customer_id), NULL, NULL FROM sales_feed
    UNION ALL
    SELECT 2, 'product_id', count(*) - count(product_id), count(product_id),
           CAST(sum(CAST(product_id AS DECIMAL(38,17))) AS DOUBLE) / count(product_id), stddev_samp(product_id),
           min(product_id), quantile_cont(product_id, 0.25), quantile_cont(product_id, 0.5),
           quantile_cont(product_id, 0.75), max(product_id), NULL, NULL FROM sales_feed
    UNION ALL
    SELECT 3, 'sale_date', count(*) - count(sale_date), count(sale_date), NULL, NULL, NULL, NULL, NULL, NULL, NULL,
           CAST(min(sale_date) AS TIMESTAMP), CAST(max(sale_date) AS TIMESTAMP) FROM sales_feed
    UNION ALL
    SELECT 4, 'quantity', count(*) - count(quantity), count(quantity),
           CAST(sum(CAST(quantity AS DECIMAL(38,17))) AS DOUBLE) / count(quantity), stddev_samp(quantity),
           min(quantity), quantile_cont(quantity, 0.25), quantile_cont(quantity, 0.5),
           quantile_cont(quantity, 0.75), max(quantity), NULL, NULL FROM sales_feed
    UNION ALL
    SELECT 5, 'price', count(*) - count(price), count(price),
           CAST(sum(CAST(CAST(price AS VARCHAR) AS DECIMAL(38,17))) AS DOUBLE) / count(price), stddev_samp(price),
           min(price), quantile_cont(price, 0.25), quantile_cont(price, 0.5), quantile_cont(price, 0.75), max(price),
           NULL, NULL FROM sales_feed
    UNION ALL
    SELECT 6, 'delivered_at', count(*) - count(delivered_at), count(delivered_at), NULL, NULL, NULL, NULL, NULL, NULL,
           NULL, min(delivered_at), max(delivered_at) FROM sales_feed
)
