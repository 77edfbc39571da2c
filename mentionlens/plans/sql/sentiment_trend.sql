-- Daily mean sentiment, volume and engagement per brand.
WITH fact AS ({event_fact})
SELECT published_date, brand, count(*) AS event_count,
       CAST(sum(CAST(CAST(sentiment_score AS VARCHAR) AS DECIMAL(38,17))) AS DOUBLE) / count(sentiment_score) AS avg_sentiment,
       CAST(sum(engagement_count) AS BIGINT) AS total_engagement
FROM fact WHERE published_date IS NOT NULL GROUP BY published_date, brand
