-- The daily mart after retention: recomputed pairs from the pruned fact, kept pairs from before.
WITH fact AS ({event_fact}),
pruned AS (SELECT * FROM fact WHERE published_at IS NULL OR published_at >= TIMESTAMP '2025-10-07 00:00:00'),
before AS ({daily_sentiment}),
after AS ({daily_sentiment@event_fact=pruned})
SELECT sentiment_date, brand, content_count, avg_sentiment, z_score_sentiment, anomaly_flag FROM after
UNION ALL
SELECT b.sentiment_date, b.brand, b.content_count, b.avg_sentiment, b.z_score_sentiment, b.anomaly_flag FROM before b
WHERE NOT EXISTS (SELECT 1 FROM after a WHERE a.sentiment_date IS NOT DISTINCT FROM b.sentiment_date
                                          AND a.brand IS NOT DISTINCT FROM b.brand)
