-- Unified content: keys, categories and per-row window features, then the score filter.
WITH base AS ({unified_base}),
feat AS (
    SELECT *,
           CASE WHEN max(engagement_count) OVER () = 0 THEN NULL
                ELSE round(engagement_count * 1.0 / max(engagement_count) OVER () * 1000) / 1000 END AS engagement_percentile,
           CAST(row_number() OVER (PARTITION BY brand ORDER BY engagement_count DESC NULLS LAST, sentiment_event_id) AS INTEGER) AS post_rank_by_brand,
           avg(sentiment_score) OVER (PARTITION BY brand ORDER BY published_at ASC NULLS LAST, sentiment_event_id
                                      ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_sentiment_7d,
           sentiment_score - lag(sentiment_score) OVER (PARTITION BY brand ORDER BY published_at ASC NULLS LAST, sentiment_event_id) AS sentiment_change
    FROM base
)
SELECT sentiment_event_id, brand_key, source_key, content_id, creator, brand, parent_company, brand_category,
       headline, body_text, engagement_count, sentiment_score, published_at, source, subreddit, ingested_at,
       CAST(row_num AS INTEGER) AS row_num, sentiment_category, engagement_percentile, post_rank_by_brand,
       moving_avg_sentiment_7d, sentiment_change
FROM feat WHERE sentiment_score BETWEEN -1 AND 1
