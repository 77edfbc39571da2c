-- Volume, share and mean sentiment per source.
WITH fact AS ({event_fact}),
per AS (
    SELECT source, count(*) AS event_count,
           CAST(sum(CAST(CAST(sentiment_score AS VARCHAR) AS DECIMAL(38,17))) AS DOUBLE) / count(sentiment_score) AS avg_sentiment
    FROM fact GROUP BY source
)
SELECT source, event_count, event_count * 100.0 / sum(event_count) OVER () AS share_pct, avg_sentiment,
       CASE WHEN avg_sentiment > 0.1 THEN 'positive' WHEN avg_sentiment < -0.1 THEN 'negative' ELSE 'neutral' END AS band
FROM per
