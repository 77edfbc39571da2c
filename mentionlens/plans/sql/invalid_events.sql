-- Fact events dated after as_of or scored outside [-1, 1].
WITH fact AS ({event_fact})
SELECT sentiment_event_id, 'FUTURE_DATE' AS reason, published_at, sentiment_score FROM fact
WHERE published_at > TIMESTAMP '2026-01-05 00:00:00'
UNION ALL
SELECT sentiment_event_id, 'OUT_OF_RANGE', published_at, sentiment_score FROM fact
WHERE sentiment_score < -1 OR sentiment_score > 1
