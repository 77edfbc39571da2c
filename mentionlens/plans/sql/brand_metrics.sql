-- Per-brand volume, distinct content per source, sentiment and recency.
WITH fact AS ({event_fact})
SELECT brand, parent_company, brand_category, count(*) AS total_mentions,
       count(DISTINCT CASE WHEN source = 'reddit' THEN content_id END) AS reddit_mentions,
       count(DISTINCT CASE WHEN source = 'news' THEN content_id END) AS news_mentions,
       round(CAST(sum(CAST(CAST(sentiment_score AS VARCHAR) AS DECIMAL(38,17))) AS DOUBLE) / count(sentiment_score) * 1000) / 1000 AS avg_sentiment,
       round(stddev_samp(sentiment_score) * 1000) / 1000 AS sentiment_volatility,
       count(*) FILTER (WHERE sentiment_category = 'positive') AS positive_mentions,
       count(*) FILTER (WHERE sentiment_category = 'negative') AS negative_mentions,
       count(*) FILTER (WHERE sentiment_category = 'neutral') AS neutral_mentions,
       round(CAST(sum(CAST(CASE WHEN source = 'reddit' THEN engagement_count END AS DECIMAL(38,17))) AS DOUBLE)
             / nullif(count(CASE WHEN source = 'reddit' THEN engagement_count END), 0)) AS avg_reddit_engagement,
       max(CASE WHEN source = 'reddit' THEN engagement_count END) AS max_reddit_engagement,
       max(published_at) AS most_recent_mention, min(published_at) AS first_mention,
       count(*) FILTER (WHERE published_at >= TIMESTAMP '2025-12-29 00:00:00') AS mentions_last_7d,
       count(*) FILTER (WHERE published_at >= TIMESTAMP '2025-12-06 00:00:00') AS mentions_last_30d
FROM fact GROUP BY brand, parent_company, brand_category
