-- Retention of the fact: rows before and after removing events older than 90 days.
WITH fact AS ({event_fact})
SELECT 'fct_sentiment_events' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE published_at IS NULL OR published_at >= TIMESTAMP '2025-10-07 00:00:00') AS rows_after,
       count(*) FILTER (WHERE published_at < TIMESTAMP '2025-10-07 00:00:00') AS rows_deleted
FROM fact
