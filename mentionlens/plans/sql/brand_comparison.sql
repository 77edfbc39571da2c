-- Side-by-side brand volume, sentiment and engagement, with mean comments of staged posts.
WITH fact AS ({event_fact}), posts AS ({staged_posts}),
c AS (SELECT brand, CAST(sum(CAST(comments_count AS DECIMAL(38,17))) AS DOUBLE) / count(comments_count) AS avg_comments
      FROM posts GROUP BY brand)
SELECT f.brand, count(*) AS event_count, count(*) FILTER (WHERE sentiment_category = 'positive') AS positive_count,
       CAST(sum(CAST(CAST(sentiment_score AS VARCHAR) AS DECIMAL(38,17))) AS DOUBLE) / count(sentiment_score) AS avg_sentiment,
       CAST(sum(CAST(engagement_count AS DECIMAL(38,17))) AS DOUBLE) / count(engagement_count) AS avg_engagement,
       any_value(c.avg_comments) AS avg_comments
FROM fact f LEFT JOIN c ON f.brand IS NOT DISTINCT FROM c.brand GROUP BY f.brand
