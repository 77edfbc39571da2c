-- Distinct payload texts tagged against the taxonomy, with the first matching term.
WITH docs AS (SELECT DISTINCT id, title, selftext FROM post_payloads),
terms AS (
    SELECT brand_name, parent_company, category, t.term, t.pos
    FROM brand_taxonomy, unnest(list_prepend(brand_name, brand_aliases)) WITH ORDINALITY AS t(term, pos)
    WHERE t.term IS NOT NULL AND t.term <> ''
),
hits AS (
    SELECT d.id, d.title, d.selftext, t.brand_name, t.parent_company, t.category, t.term, t.pos
    FROM docs d JOIN terms t ON contains(lower(coalesce(d.title, '') || ' ' || coalesce(d.selftext, '')), lower(t.term))
)
SELECT id, title, selftext, brand_name, any_value(parent_company) AS parent_company, any_value(category) AS category,
       arg_min(term, pos) AS matched_term
FROM hits GROUP BY id, title, selftext, brand_name
