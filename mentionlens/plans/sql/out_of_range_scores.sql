-- Landed post scores outside [-1, 1].
SELECT post_id, brand, ingested_at, sentiment_score FROM forum_posts
WHERE sentiment_score < -1 OR sentiment_score > 1
