-- Up to 15 events per sentiment category with shortened text.
WITH fact AS ({event_fact}),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY sentiment_category
        ORDER BY CASE WHEN sentiment_category = 'positive' THEN -sentiment_score
                      WHEN sentiment_category = 'negative' THEN sentiment_score END ASC NULLS LAST,
                 CASE WHEN sentiment_category = 'neutral' THEN published_at END DESC NULLS LAST,
                 sentiment_event_id DESC) AS r
    FROM fact
)
SELECT sentiment_category, CAST(r AS INTEGER) AS rank_no, sentiment_event_id, brand, source,
       substr(headline, 1, 100) AS headline, substr(body_text, 1, 1000) AS body_text, sentiment_score, published_at
FROM ranked WHERE r <= 15
