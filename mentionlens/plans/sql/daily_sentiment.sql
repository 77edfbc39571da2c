-- Daily sentiment per brand with the z-score anomaly flag.
WITH fact AS ({event_fact}),
daily AS (
    SELECT published_date AS sentiment_date, brand, count(*) AS content_count,
           count(DISTINCT source) AS source_count,
           round(CAST(sum(CAST(CAST(sentiment_score AS VARCHAR) AS DECIMAL(38,17))) AS DOUBLE) / count(sentiment_score) * 1000) / 1000 AS avg_sentiment,
           round(min(sentiment_score) * 1000) / 1000 AS min_sentiment,
           round(max(sentiment_score) * 1000) / 1000 AS max_sentiment,
           round(stddev_samp(sentiment_score) * 1000) / 1000 AS stddev_sentiment,
           count(*) FILTER (WHERE sentiment_category = 'positive') AS positive_count,
           count(*) FILTER (WHERE sentiment_category = 'negative') AS negative_count,
           count(*) FILTER (WHERE sentiment_category = 'neutral') AS neutral_count,
           round(count(*) FILTER (WHERE sentiment_category = 'positive') * 1.0 / count(*) * 1000) / 1000 AS positive_ratio,
           CAST(sum(engagement_count) AS BIGINT) AS total_engagement,
           round(CAST(sum(CAST(engagement_count AS DECIMAL(38,17))) AS DOUBLE) / count(engagement_count) * 100) / 100 AS avg_engagement
    FROM fact GROUP BY published_date, brand
),
centred AS (
    SELECT *, CAST(sum(CAST(CAST(avg_sentiment AS VARCHAR) AS DECIMAL(38,17))) OVER (PARTITION BY brand) AS DOUBLE)
              / count(avg_sentiment) OVER (PARTITION BY brand) AS m
    FROM daily
),
scored AS (
    SELECT *, (avg_sentiment - m) / nullif(stddev_samp(avg_sentiment) OVER (PARTITION BY brand), 0) AS z
    FROM centred
)
SELECT sentiment_date, brand, content_count, source_count, avg_sentiment, min_sentiment, max_sentiment,
       stddev_sentiment, positive_count, negative_count, neutral_count, positive_ratio, total_engagement,
       avg_engagement, round(z * 1000) / 1000 AS z_score_sentiment,
       CASE WHEN abs(z) > 2 THEN 'ANOMALY' ELSE 'NORMAL' END AS anomaly_flag
FROM scored
