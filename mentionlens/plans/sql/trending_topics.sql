-- Trending score, rank, status and tone per brand topic with at least three mentions.
WITH t AS ({topic_metrics}),
scored AS (
    SELECT *,
           CASE WHEN mentions_last_14d = 0 THEN 0.0
                ELSE round((mentions_last_7d * 2.0 / mentions_last_14d) * log10(mention_count + 1)
                           * (1 + avg_engagement / 100.0) * 100) / 100 END AS trending_score,
           dense_rank() OVER (PARTITION BY brand ORDER BY mention_count DESC) AS topic_rank_for_brand,
           CAST(sum(mention_count) OVER (PARTITION BY topic) AS BIGINT) AS topic_total_mentions
    FROM t
)
SELECT brand, parent_company, topic, mention_count, mentions_last_7d, mentions_last_14d, trending_score,
       topic_rank_for_brand, topic_total_mentions, avg_sentiment,
       round(positive_mentions * 100.0 / mention_count * 10) / 10 AS positive_pct, avg_engagement,
       CASE WHEN trending_score > 10 AND mentions_last_7d > mentions_last_14d / 2.0 THEN 'HOT'
            WHEN trending_score > 5 THEN 'TRENDING'
            WHEN mention_count > 10 THEN 'STABLE' ELSE 'EMERGING' END AS trend_status,
       CASE WHEN avg_sentiment > 0.3 THEN 'POSITIVE_BUZZ' WHEN avg_sentiment < -0.3 THEN 'NEGATIVE_BUZZ'
            ELSE 'NEUTRAL_DISCUSSION' END AS sentiment_tone
FROM scored WHERE mention_count >= 3
