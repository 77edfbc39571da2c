-- The fact built from rows ingested before December, refreshed from every landed row.
WITH early_posts AS (SELECT * FROM forum_posts WHERE ingested_at < TIMESTAMP '2025-12-01 00:00:00'),
early_articles AS (SELECT * FROM news_articles WHERE ingested_at < TIMESTAMP '2025-12-01 00:00:00'),
target AS ({event_fact@forum_posts_rows=early_posts@news_articles_rows=early_articles}),
mark AS (SELECT least(coalesce(max(published_at), TIMESTAMP '1900-01-01'), TIMESTAMP '2026-01-05 00:00:00')
                - INTERVAL 1 DAY AS lo FROM target),
all_unified AS ({unified_base}),
batch_unified AS (SELECT u.* FROM all_unified u, mark WHERE u.published_at >= mark.lo),
kept AS ({event_fact@unified_base=batch_unified})
SELECT sentiment_event_id, brand, content_id, source, sentiment_score, sentiment_category, published_at,
       ingested_at, published_date
FROM target WHERE sentiment_event_id NOT IN (SELECT sentiment_event_id FROM kept)
UNION ALL
SELECT sentiment_event_id, brand, content_id, source, sentiment_score, sentiment_category, published_at,
       ingested_at, published_date
FROM kept
