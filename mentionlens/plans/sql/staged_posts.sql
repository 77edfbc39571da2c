-- Staged forum posts: valid rows only, one per (post_id, author, created_at).
WITH labelled AS (
    SELECT p.*, upper(trim(nfc_normalize(brand), ' ' || chr(160))) AS label
    FROM ({forum_posts_rows}) p
),
valid AS (
    SELECT * FROM labelled
    WHERE post_id IS NOT NULL AND brand IS NOT NULL AND sentiment_score IS NOT NULL
      AND sentiment_score BETWEEN -1 AND 1
      AND NOT coalesce(created_at > TIMESTAMP '2026-01-05 00:00:00', false)
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY post_id, author, created_at
        ORDER BY ingested_at DESC, label, sentiment_score, upvotes DESC NULLS LAST, url, title, body) AS rn
    FROM valid
)
SELECT post_id, author, label AS brand,
       upper(trim(parent_company, ' ' || chr(160))) AS parent_company,
       upper(trim(brand_category, ' ' || chr(160))) AS brand_category,
       regexp_replace(regexp_replace(title, '^[\s' || chr(160) || ']+|[\s' || chr(160) || ']+$', '', 'g'),
                      '^([^\t\n\f\r ]*)[\t\n\f\r ]+', '\1 ') AS title,
       body, upvotes, comments_count, created_at,
       round(sentiment_score * 1000) / 1000 AS sentiment_score,
       'reddit' AS source, subreddit, ingested_at
FROM ranked WHERE rn = 1
