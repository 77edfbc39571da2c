-- Each brand's most positive, negative and engaged events of its latest week.
WITH recent AS (
    SELECT * FROM ({event_fact}) WHERE published_at IS NOT NULL
    QUALIFY published_at >= max(published_at) OVER (PARTITION BY brand) - INTERVAL 7 DAY
), lists AS (
    SELECT 'most_positive' AS list_name, 5 AS most, row_number() OVER (PARTITION BY brand ORDER BY sentiment_score DESC NULLS LAST, published_at DESC, sentiment_event_id DESC) AS rank_no, * FROM recent
    UNION ALL
    SELECT 'most_negative', 5, row_number() OVER (PARTITION BY brand ORDER BY sentiment_score NULLS LAST, published_at DESC, sentiment_event_id DESC), * FROM recent
    UNION ALL
    SELECT 'most_engaged', 10, row_number() OVER (PARTITION BY brand ORDER BY engagement_count DESC NULLS LAST, published_at DESC, sentiment_event_id DESC), * FROM recent WHERE source = 'reddit'
)
SELECT brand, list_name, rank_no, sentiment_event_id, source, subreddit, headline, sentiment_score, engagement_count, published_at
FROM lists WHERE rank_no <= most
