-- Brands whose mean event score lies outside [-0.3, 0.3].
WITH fact AS ({event_fact}),
m AS (SELECT brand, count(*) AS events,
             CAST(sum(CAST(CAST(sentiment_score AS VARCHAR) AS DECIMAL(38,17))) AS DOUBLE) / count(sentiment_score) AS mean_score
      FROM fact GROUP BY brand)
SELECT * FROM m WHERE mean_score < -0.3 OR mean_score > 0.3
