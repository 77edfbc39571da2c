-- Event count and mean sentiment per hour of day.
WITH fact AS ({event_fact})
SELECT published_hour, count(*) AS event_count,
       round(CAST(sum(CAST(CAST(sentiment_score AS VARCHAR) AS DECIMAL(38,17))) AS DOUBLE) / count(sentiment_score) * 1000) / 1000 AS avg_sentiment
FROM fact GROUP BY published_hour
