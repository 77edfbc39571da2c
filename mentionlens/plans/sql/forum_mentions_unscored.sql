-- Raw post mentions from the landed payloads, every column but the open score.
WITH terms AS (
    SELECT brand_name, parent_company, category, t.term
    FROM brand_taxonomy, unnest(list_prepend(brand_name, brand_aliases)) AS t(term)
    WHERE t.term IS NOT NULL AND t.term <> ''
),
tagged AS (
    SELECT DISTINCT p.*, t.brand_name, t.parent_company, t.category
    FROM post_payloads p JOIN terms t
      ON contains(lower(coalesce(p.title, '') || ' ' || coalesce(p.selftext, '')), lower(t.term))
),
firsts AS (
    SELECT *, row_number() OVER (PARTITION BY id, brand_name
                                 ORDER BY fetched_at, score DESC NULLS LAST, num_comments DESC NULLS LAST,
                                          title NULLS LAST, selftext NULLS LAST) AS rn
    FROM tagged
)
SELECT id AS post_id, coalesce(author, 'deleted') AS author, brand_name AS brand, parent_company,
       category AS brand_category, title,
       CASE WHEN selftext IS NULL OR selftext = '' THEN title ELSE selftext END AS body,
       score AS upvotes, num_comments AS comments_count,
       make_timestamp(CAST(round(created_utc * 1000000) AS BIGINT)) AS created_at,
       'reddit' AS source, subreddit, fetched_at AS ingested_at, 'https://forum.example' || permalink AS url
FROM firsts WHERE rn = 1
