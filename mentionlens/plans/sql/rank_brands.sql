-- Percent ranks across brands and dense ranks within category.
WITH m AS ({brand_metrics})
SELECT brand, parent_company, brand_category,
       percent_rank() OVER (ORDER BY avg_sentiment ASC NULLS LAST) AS sentiment_percentile,
       percent_rank() OVER (ORDER BY total_mentions ASC NULLS LAST) AS volume_percentile,
       percent_rank() OVER (ORDER BY avg_reddit_engagement ASC NULLS LAST) AS engagement_percentile,
       dense_rank() OVER (PARTITION BY brand_category ORDER BY avg_sentiment DESC NULLS LAST) AS sentiment_rank_in_category,
       dense_rank() OVER (PARTITION BY brand_category ORDER BY total_mentions DESC NULLS LAST) AS volume_rank_in_category
FROM m
