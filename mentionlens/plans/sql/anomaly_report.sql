-- Anomalous brand days since 2025-10-01.
WITH daily AS ({daily_sentiment})
SELECT sentiment_date, brand, avg_sentiment, round(z_score_sentiment * 100) / 100 AS z_score, content_count
FROM daily WHERE anomaly_flag = 'ANOMALY' AND sentiment_date >= DATE '2025-10-01'
