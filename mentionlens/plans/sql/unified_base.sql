-- Unified content with window features, before the score filter.
WITH stg_posts AS ({staged_posts}),
stg_articles AS ({staged_articles}),
content AS (
    SELECT post_id AS content_id, author AS creator, brand, parent_company, brand_category,
           title AS headline, body AS body_text, upvotes AS engagement_count, sentiment_score,
           created_at AS published_at, source, subreddit, ingested_at
    FROM stg_posts
    UNION ALL
    SELECT article_id, publication, brand, parent_company, brand_category, headline, body,
           CAST(0 AS BIGINT), sentiment_score, published_at, source, CAST(NULL AS VARCHAR), ingested_at
    FROM stg_articles
),
keyed AS (
    SELECT *, row_number() OVER (
        PARTITION BY content_id, published_at
        ORDER BY ingested_at, source, brand, creator, sentiment_score, headline, parent_company,
                 brand_category, engagement_count, body_text) AS row_num
    FROM content
),
unified AS (
    SELECT md5(coalesce(CAST(content_id AS VARCHAR), '') || '|' || coalesce(CAST(published_at AS VARCHAR), '')
               || '|' || CAST(row_num AS VARCHAR)) AS sentiment_event_id,
           md5(coalesce(brand, '')) AS brand_key,
           CASE source WHEN 'reddit' THEN 1 WHEN 'news' THEN 2 ELSE 0 END AS source_key,
           content_id, creator, brand, parent_company, brand_category, headline, body_text,
           engagement_count, sentiment_score,
           CASE WHEN sentiment_score >= 0.5 THEN 'positive'
                WHEN sentiment_score <= -0.5 THEN 'negative' ELSE 'neutral' END AS sentiment_category,
           published_at, source, subreddit, ingested_at, row_num
    FROM keyed
)
SELECT * FROM unified
