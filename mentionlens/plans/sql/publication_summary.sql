-- Article count and score summary per publication of the staged articles.
WITH a AS ({staged_articles})
SELECT publication, count(*) AS article_count,
       CAST(sum(CAST(CAST(sentiment_score AS VARCHAR) AS DECIMAL(38,17))) AS DOUBLE) / count(sentiment_score) AS avg_sentiment,
       min(sentiment_score) AS min_sentiment, max(sentiment_score) AS max_sentiment
FROM a GROUP BY publication
