-- Runs of anomalous days of one brand and direction, with their leading event.
WITH days AS (
    SELECT *, CASE WHEN z_score_sentiment > 0 THEN 'positive' ELSE 'negative' END AS direction FROM ({daily_sentiment})
    WHERE anomaly_flag = 'ANOMALY' AND sentiment_date IS NOT NULL
), begun AS (
    SELECT *, coalesce(sentiment_date - lag(sentiment_date) OVER w, 2) > 1 AS begins FROM days WINDOW w AS (PARTITION BY brand, direction ORDER BY sentiment_date)
), runs AS (
    SELECT *, count_if(begins) OVER (PARTITION BY brand, direction ORDER BY sentiment_date) AS run FROM begun
), alerts AS (
    SELECT brand, direction, min(sentiment_date) AS first_date, max(sentiment_date) AS last_date, count(*) AS anomaly_days,
           arg_max(z_score_sentiment, abs(z_score_sentiment)) AS peak_z, CAST(sum(content_count) AS BIGINT) AS content_count
    FROM runs GROUP BY brand, direction, run
)
SELECT a.*, f.sentiment_event_id AS lead_event_id, f.headline AS lead_headline
FROM alerts a LEFT JOIN ({event_fact}) f ON f.brand IS NOT DISTINCT FROM a.brand AND f.published_date BETWEEN a.first_date AND a.last_date
QUALIFY row_number() OVER (PARTITION BY a.brand, direction, first_date ORDER BY CASE direction WHEN 'positive' THEN -f.sentiment_score ELSE f.sentiment_score END, f.engagement_count DESC NULLS LAST, f.sentiment_event_id DESC) = 1
