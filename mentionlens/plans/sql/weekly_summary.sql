-- Per Monday week and brand from the daily mart.
WITH daily AS ({daily_sentiment})
SELECT CAST(date_trunc('week', sentiment_date) AS DATE) AS week_start, brand,
       round(CAST(sum(CAST(CAST(avg_sentiment AS VARCHAR) AS DECIMAL(38,17))) AS DOUBLE) / count(avg_sentiment) * 1000) / 1000 AS weekly_sentiment,
       CAST(sum(content_count) AS BIGINT) AS weekly_mentions,
       round(CAST(sum(CAST(CAST(positive_ratio AS VARCHAR) AS DECIMAL(38,17))) AS DOUBLE) / count(positive_ratio) * 1000) / 1000 AS avg_positive_ratio
FROM daily GROUP BY 1, brand
