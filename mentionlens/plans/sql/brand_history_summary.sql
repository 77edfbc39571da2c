-- Per brand over its whole daily history.
WITH daily AS ({daily_sentiment})
SELECT brand,
       round(CAST(sum(CAST(CAST(avg_sentiment AS VARCHAR) AS DECIMAL(38,17))) AS DOUBLE) / count(avg_sentiment) * 1000) / 1000 AS overall_sentiment,
       round(CAST(sum(CAST(CAST(positive_ratio AS VARCHAR) AS DECIMAL(38,17))) AS DOUBLE) / count(positive_ratio) * 1000) / 1000 AS positive_ratio,
       CAST(sum(content_count) AS BIGINT) AS total_mentions,
       round(CAST(sum(CAST(CAST(avg_engagement AS VARCHAR) AS DECIMAL(38,17))) AS DOUBLE) / count(avg_engagement)) AS avg_engagement,
       count(*) FILTER (WHERE anomaly_flag = 'ANOMALY') AS anomaly_days
FROM daily GROUP BY brand
