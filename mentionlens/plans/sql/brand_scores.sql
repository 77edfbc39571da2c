-- Net sentiment, engagement rate and momentum per brand.
WITH m AS ({brand_metrics})
SELECT brand, parent_company, brand_category,
       round((positive_mentions * 100.0 / nullif(total_mentions, 0) - negative_mentions * 100.0 / nullif(total_mentions, 0)) * 100) / 100 AS net_sentiment_score,
       round(avg_reddit_engagement / nullif(reddit_mentions, 0) * 100) / 100 AS engagement_rate,
       round((4.0 * mentions_last_7d - mentions_last_30d) * 100.0 / nullif(mentions_last_30d, 0) * 100) / 100 AS momentum_pct
FROM m
