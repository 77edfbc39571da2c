-- The newest week of events against the week before.
WITH fact AS ({event_fact}),
t AS (SELECT max(published_date) AS t FROM fact),
a AS (
    SELECT count(*) FILTER (WHERE published_date > t - 7 AND published_date <= t) AS current_count,
           count(*) FILTER (WHERE published_date > t - 14 AND published_date <= t - 7) AS prior_count,
           CAST(sum(CAST(CAST(sentiment_score AS VARCHAR) AS DECIMAL(38,17))) FILTER (WHERE published_date > t - 7 AND published_date <= t) AS DOUBLE)
               / nullif(count(*) FILTER (WHERE published_date > t - 7 AND published_date <= t), 0) AS current_avg,
           CAST(sum(CAST(CAST(sentiment_score AS VARCHAR) AS DECIMAL(38,17))) FILTER (WHERE published_date > t - 14 AND published_date <= t - 7) AS DOUBLE)
               / nullif(count(*) FILTER (WHERE published_date > t - 14 AND published_date <= t - 7), 0) AS pavg,
           count(*) FILTER (WHERE published_date > t - 7 AND published_date <= t AND sentiment_category = 'positive') AS cpos,
           count(*) FILTER (WHERE published_date > t - 14 AND published_date <= t - 7 AND sentiment_category = 'positive') AS ppos
    FROM fact, t
)
SELECT current_count, prior_count, current_count - prior_count AS count_change,
       CASE WHEN prior_count = 0 THEN 0.0 ELSE (current_count - prior_count) * 100.0 / prior_count END AS count_change_pct,
       current_avg, coalesce(pavg, 0.0) AS prior_avg, current_avg - coalesce(pavg, 0.0) AS avg_change,
       cpos * 100.0 / nullif(current_count, 0) AS current_positive_pct,
       coalesce(ppos * 100.0 / nullif(prior_count, 0), 0.0) AS prior_positive_pct,
       cpos * 100.0 / nullif(current_count, 0) - coalesce(ppos * 100.0 / nullif(prior_count, 0), 0.0) AS positive_pct_change
FROM a
