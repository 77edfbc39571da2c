-- The ten most engaged items per brand, ranked before the score filter.
WITH u AS ({unified_content})
SELECT brand, post_rank_by_brand AS rank_no, sentiment_event_id, content_id, source, engagement_count, sentiment_score
FROM u WHERE post_rank_by_brand <= 10
