-- One-row summary of the fact and marts.
WITH fact AS ({event_fact}), daily AS ({daily_sentiment}), comp AS ({competitive_position}), topics AS ({trending_topics})
SELECT (SELECT count(*) FROM fact) AS fact_rows, (SELECT count(*) FROM daily) AS daily_rows,
       (SELECT count(*) FROM comp) AS competitive_rows, (SELECT count(*) FROM topics) AS topic_rows,
       (SELECT count(DISTINCT brand) FROM fact) AS distinct_brands, (SELECT max(published_at) FROM fact) AS newest_event,
       (SELECT round(CAST(sum(CAST(CAST(sentiment_score AS VARCHAR) AS DECIMAL(38,17))) AS DOUBLE) / count(sentiment_score) * 1000) / 1000 FROM fact) AS avg_sentiment,
       (SELECT count(*) FROM fact WHERE sentiment_category = 'positive') AS positive_events,
       (SELECT count(*) FROM fact WHERE sentiment_category = 'negative') AS negative_events
