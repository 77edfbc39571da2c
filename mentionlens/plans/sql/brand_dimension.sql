-- One row per brand of first content rows with a valid score: key, parent, category.
WITH stg_posts AS ({staged_posts}),
stg_articles AS ({staged_articles}),
content AS (
    SELECT post_id AS content_id, author AS creator, brand, parent_company, brand_category, title AS headline,
           body AS body_text, upvotes AS engagement_count, sentiment_score, created_at AS published_at, source, ingested_at
    FROM stg_posts
    UNION ALL
    SELECT article_id, publication, brand, parent_company, brand_category, headline, body, CAST(0 AS BIGINT),
           sentiment_score, published_at, source, ingested_at
    FROM stg_articles
),
keyed AS (
    SELECT *, row_number() OVER (
        PARTITION BY content_id, published_at
        ORDER BY ingested_at, source, brand, creator, sentiment_score, headline, parent_company,
                 brand_category, engagement_count, body_text) AS row_num
    FROM content
)
SELECT md5(brand) AS brand_key, brand, max(parent_company) AS parent_company, max(brand_category) AS category,
       'Private' AS company_type, true AS is_active
FROM keyed WHERE row_num = 1 AND sentiment_score BETWEEN -1 AND 1 AND brand IS NOT NULL GROUP BY brand
