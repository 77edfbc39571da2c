-- Recent daily means against the value seven rows earlier.
WITH daily AS ({daily_sentiment}),
recent AS (SELECT * FROM daily WHERE sentiment_date >= DATE '2025-12-06')
SELECT sentiment_date, brand, round(avg_sentiment * 1000) / 1000 AS sentiment,
       round(lag(avg_sentiment, 7) OVER (PARTITION BY brand ORDER BY sentiment_date) * 1000) / 1000 AS sentiment_7d_ago,
       round((avg_sentiment - lag(avg_sentiment, 7) OVER (PARTITION BY brand ORDER BY sentiment_date)) * 1000) / 1000 AS change_7d
FROM recent
