-- The 50 strongest HOT or TRENDING brand topics.
WITH t AS ({trending_topics})
SELECT CAST(row_number() OVER (ORDER BY trending_score DESC, brand, topic) AS INTEGER) AS rank_no, brand, parent_company,
       topic, trending_score, trend_status, mention_count
FROM t WHERE trend_status IN ('HOT', 'TRENDING') ORDER BY trending_score DESC, brand, topic LIMIT 50
