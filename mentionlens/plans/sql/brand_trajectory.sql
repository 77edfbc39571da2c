-- One brand's daily trajectory from 2025-11-01.
WITH daily AS ({daily_sentiment})
SELECT sentiment_date, avg_sentiment, content_count, anomaly_flag FROM daily
WHERE brand = 'FIZZBOLT' AND sentiment_date >= DATE '2025-11-01'
