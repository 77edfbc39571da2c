-- The latest row of every landed table by 2026-01-05, and whether it is at most a week old.
WITH t AS (
SELECT 'forum_posts' AS table_name, max(ingested_at) FILTER (ingested_at <= TIMESTAMP '2026-01-05') AS newest FROM forum_posts
  UNION ALL SELECT 'news_articles' AS table_name, max(ingested_at) FILTER (ingested_at <= TIMESTAMP '2026-01-05') AS newest FROM news_articles
  UNION ALL SELECT 'post_payloads' AS table_name, max(fetched_at) FILTER (fetched_at <= TIMESTAMP '2026-01-05') AS newest FROM post_payloads
  UNION ALL SELECT 'news_responses' AS table_name, max(fetched_at) FILTER (fetched_at <= TIMESTAMP '2026-01-05') AS newest FROM news_responses
  UNION ALL SELECT 'order_lines' AS table_name, max(ORDERDATE) FILTER (ORDERDATE <= TIMESTAMP '2026-01-05') AS newest FROM order_lines
  UNION ALL SELECT 'sales_feed' AS table_name, max(delivered_at) FILTER (delivered_at <= TIMESTAMP '2026-01-05') AS newest FROM sales_feed
  UNION ALL SELECT 'sku_daily_sales' AS table_name, max(CAST(order_date AS TIMESTAMP)) FILTER (CAST(order_date AS TIMESTAMP) <= TIMESTAMP '2026-01-05') AS newest FROM sku_daily_sales)
SELECT table_name, newest, coalesce(newest >= TIMESTAMP '2025-12-29', false) AS passed FROM t
