-- Per sentiment category of the fact: count, percent, mean score and engagement.
WITH fact AS ({event_fact}),
per AS (
    SELECT sentiment_category, count(*) AS event_count,
           CAST(sum(CAST(CAST(sentiment_score AS VARCHAR) AS DECIMAL(38,17))) AS DOUBLE) / count(sentiment_score) AS s,
           CAST(sum(CAST(engagement_count AS DECIMAL(38,17))) AS DOUBLE) / count(engagement_count) AS e
    FROM fact GROUP BY sentiment_category
)
SELECT sentiment_category, event_count,
       round(event_count * 100.0 / sum(event_count) OVER () * 100) / 100 AS pct,
       round(s * 1000) / 1000 AS avg_score, round(e) AS avg_engagement
FROM per
