-- Customers scored by how recently, how often and for how much they bought.
WITH s AS ({latest_sales}),
c AS (
  SELECT customer_id, max(sale_date) AS last_sale, count(*) AS sales_count,
         round(coalesce(sum(CAST(total_amount AS DECIMAL(38, 10))), 0) * 100) / 100.0 AS revenue
  FROM s GROUP BY customer_id),
r AS (
  SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_sale NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
         CAST(1 + 5 * (rank() OVER (ORDER BY sales_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
         CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
  FROM c)
SELECT customer_id, last_sale, sales_count, CAST(revenue AS DOUBLE) AS revenue, recency_score, frequency_score, revenue_score,
       concat(recency_score, frequency_score, revenue_score) AS segment
FROM r
