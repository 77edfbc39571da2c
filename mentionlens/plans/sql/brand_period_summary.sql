-- Latest period against the one before, per brand and period length.
WITH fact AS ({event_fact}),
ev AS (SELECT f.*, max(published_at) OVER (PARTITION BY brand) AS t FROM fact f WHERE published_at IS NOT NULL),
x AS (SELECT ev.*, n.period_days FROM ev, (VALUES (7), (14), (30), (60), (90)) n(period_days)),
a AS (
    SELECT brand, CAST(period_days AS INTEGER) AS period_days,
           count(*) FILTER (WHERE published_at >= t - to_days(period_days)) AS mentions,
           count(*) FILTER (WHERE published_at >= t - to_days(2 * period_days) AND published_at < t - to_days(period_days)) AS prior_mentions,
           CAST(sum(CAST(CAST(sentiment_score AS VARCHAR) AS DECIMAL(38,17))) FILTER (WHERE published_at >= t - to_days(period_days)) AS DOUBLE)
               / nullif(count(*) FILTER (WHERE published_at >= t - to_days(period_days)), 0) AS avg_sentiment,
           CAST(sum(CAST(CAST(sentiment_score AS VARCHAR) AS DECIMAL(38,17))) FILTER (WHERE published_at >= t - to_days(2 * period_days) AND published_at < t - to_days(period_days)) AS DOUBLE)
               / nullif(count(*) FILTER (WHERE published_at >= t - to_days(2 * period_days) AND published_at < t - to_days(period_days)), 0) AS pavg,
           count(*) FILTER (WHERE published_at >= t - to_days(period_days) AND sentiment_category = 'positive') AS cp,
           count(*) FILTER (WHERE published_at >= t - to_days(period_days) AND sentiment_category = 'negative') AS cn,
           count(*) FILTER (WHERE published_at >= t - to_days(2 * period_days) AND published_at < t - to_days(period_days) AND sentiment_category = 'positive') AS pp,
           count(*) FILTER (WHERE published_at >= t - to_days(2 * period_days) AND published_at < t - to_days(period_days) AND sentiment_category = 'negative') AS pn
    FROM x GROUP BY brand, period_days
),
b AS (
    SELECT *, CASE WHEN prior_mentions = 0 THEN 0.0 ELSE pavg END AS prior_avg_sentiment,
           cp * 100.0 / nullif(mentions, 0) AS positive_pct, cn * 100.0 / nullif(mentions, 0) AS negative_pct,
           CASE WHEN prior_mentions = 0 THEN 0.0 ELSE pp * 100.0 / prior_mentions - pn * 100.0 / prior_mentions END AS prior_net
    FROM a
)
SELECT brand, period_days, mentions, prior_mentions,
       CASE WHEN prior_mentions = 0 THEN 0.0 ELSE (mentions - prior_mentions) * 100.0 / prior_mentions END AS mention_change_pct,
       avg_sentiment, prior_avg_sentiment, avg_sentiment - prior_avg_sentiment AS sentiment_change,
       positive_pct, negative_pct, positive_pct - negative_pct AS net_sentiment, prior_net,
       positive_pct - negative_pct - prior_net AS net_change,
       CASE WHEN avg_sentiment - prior_avg_sentiment > 0.05 THEN 'improving'
            WHEN avg_sentiment - prior_avg_sentiment < -0.05 THEN 'declining' ELSE 'stable' END AS direction
FROM b
