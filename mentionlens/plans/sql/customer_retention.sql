-- Activity and revenue of each month's new customers in every month since.
WITH s AS ({latest_sales}),
p AS (
  SELECT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS m, total_amount
  FROM s WHERE sale_date IS NOT NULL AND quantity > 0),
c AS (SELECT customer_id, min(m) AS cohort_month FROM p GROUP BY customer_id),
n AS (SELECT cohort_month, count(*) AS customers FROM c GROUP BY cohort_month),
g AS (
  SELECT cohort_month, customers, CAST(k AS INTEGER) AS months_later, CAST(cohort_month + to_months(CAST(k AS INTEGER)) AS DATE) AS m
  FROM n, range(0, 1200) r(k)
  WHERE cohort_month + to_months(CAST(k AS INTEGER)) <= (SELECT max(m) FROM p)),
a AS (
  SELECT cohort_month, m, count(DISTINCT customer_id) AS active, sum(CAST(total_amount AS DECIMAL(38, 10))) AS amount
  FROM p JOIN c USING (customer_id) GROUP BY cohort_month, m)
SELECT cohort_month, months_later, customers, coalesce(active, 0) AS active_customers,
       coalesce(active, 0) / customers AS retention, coalesce(CAST(amount AS DOUBLE), 0) AS revenue
FROM g LEFT JOIN a USING (cohort_month, m)
