-- Most positive, most negative and most engaged events, 15 each.
WITH fact AS ({event_fact}),
ranked AS (
    SELECT *,
           row_number() OVER (ORDER BY sentiment_score DESC, published_at DESC NULLS LAST, sentiment_event_id DESC) AS rp,
           row_number() OVER (ORDER BY sentiment_score ASC, published_at DESC NULLS LAST, sentiment_event_id DESC) AS rn,
           row_number() OVER (ORDER BY engagement_count DESC NULLS LAST, published_at DESC NULLS LAST, sentiment_event_id DESC) AS re
    FROM fact
)
SELECT 'most_positive' AS list_name, CAST(rp AS INTEGER) AS rank_no, sentiment_event_id, brand, source, headline,
       sentiment_score, engagement_count, published_at FROM ranked WHERE rp <= 15
UNION ALL
SELECT 'most_negative', CAST(rn AS INTEGER), sentiment_event_id, brand, source, headline, sentiment_score,
       engagement_count, published_at FROM ranked WHERE rn <= 15
UNION ALL
SELECT 'most_engaged', CAST(re AS INTEGER), sentiment_event_id, brand, source, headline, sentiment_score,
       engagement_count, published_at FROM ranked WHERE re <= 15
