-- Revenue of each sale month as known at the end of each month of deliveries.
WITH feed AS (
    SELECT DISTINCT *, date_trunc('month', sale_date)::DATE AS sale_month,
           date_trunc('month', delivered_at)::DATE AS month, CAST(quantity AS DOUBLE) * price AS total_amount
    FROM sales_feed
), months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS known_month FROM feed
), known AS (
    SELECT known_month, feed.* FROM months JOIN feed ON month <= known_month
    QUALIFY rank() OVER (PARTITION BY known_month, sale_id ORDER BY delivered_at DESC) = 1
), carried AS (
    SELECT DISTINCT known_month, sale_month FROM months JOIN feed ON month <= known_month
), revenue AS (
    SELECT c.known_month, c.sale_month, count(k.sale_id) AS sales_count, coalesce(sum(k.total_amount::DECIMAL(38, 17)), 0)::DOUBLE AS revenue
    FROM carried c LEFT JOIN known k ON k.known_month = c.known_month AND k.sale_month IS NOT DISTINCT FROM c.sale_month
    GROUP BY ALL
)
SELECT r.*, f.revenue AS final_revenue, CASE WHEN f.revenue <> 0 THEN r.revenue * 100 / f.revenue END AS reported_pct
FROM revenue r JOIN revenue f ON f.sale_month IS NOT DISTINCT FROM r.sale_month
WHERE f.known_month = (SELECT max(known_month) FROM months)
