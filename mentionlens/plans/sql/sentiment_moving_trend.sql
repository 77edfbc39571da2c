-- Daily mean sentiment beside the mean of the moving average.
WITH u AS ({unified_content})
SELECT brand, CAST(published_at AS DATE) AS trend_date, avg(sentiment_score) AS daily_sentiment,
       avg(moving_avg_sentiment_7d) AS trend_7d, count(*) AS content_count
FROM u GROUP BY ALL
