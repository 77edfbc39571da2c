-- Raw article mentions from the landed responses, every column but the open score.
WITH cands AS (
    SELECT r.response_id, r.fetched_at, a.pos, a.art
    FROM news_responses r, unnest(r.articles) WITH ORDINALITY AS a(art, pos)
),
terms AS (
    SELECT brand_name, parent_company, category, t.term
    FROM brand_taxonomy, unnest(list_prepend(brand_name, brand_aliases)) AS t(term)
    WHERE t.term IS NOT NULL AND t.term <> ''
),
tagged AS (
    SELECT DISTINCT c.response_id, c.fetched_at, c.pos, c.art, t.brand_name, t.parent_company, t.category
    FROM cands c JOIN terms t
      ON contains(lower(coalesce(c.art.title, '') || ' ' || coalesce(c.art.description, '')), lower(t.term))
),
firsts AS (
    SELECT *, row_number() OVER (PARTITION BY art.url, brand_name ORDER BY fetched_at, response_id, pos) AS rn FROM tagged
)
SELECT nullif(substr(regexp_extract(art.url, '[^/]*$'), 1, 50), '') AS article_id,
       coalesce(art.source.name, 'Unknown') AS publication, brand_name AS brand, parent_company,
       category AS brand_category, art.title AS headline,
       CASE WHEN art.description IS NULL OR art.description = '' THEN art.content ELSE art.description END AS body,
       art.url AS url, TRY_CAST(regexp_replace(art.publishedAt, 'Z$', '') AS TIMESTAMP) AS published_at,
       'news' AS source, fetched_at AS ingested_at
FROM firsts WHERE rn = 1
