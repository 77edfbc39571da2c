-- Coverage of the raw mention tables per brand, parent and source.
WITH per AS (
    SELECT brand, parent_company, 'reddit' AS source, count(*) AS mentions,
           CAST(coalesce(sum(upvotes), 0) AS BIGINT) AS upvotes, avg(sentiment_score) AS avg_sentiment
    FROM forum_posts WHERE brand IS NOT NULL AND parent_company IS NOT NULL GROUP BY brand, parent_company
    UNION ALL
    SELECT brand, parent_company, 'news', count(*), CAST(NULL AS BIGINT), avg(sentiment_score)
    FROM news_articles WHERE brand IS NOT NULL AND parent_company IS NOT NULL GROUP BY brand, parent_company
)
SELECT brand, parent_company, source, mentions, upvotes, avg_sentiment,
       round_even(mentions * 100.0 / sum(mentions) OVER (), 2) AS share_of_voice
FROM per
