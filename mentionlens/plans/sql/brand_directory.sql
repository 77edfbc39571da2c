-- Brands by mention count with the attributes of their newest event (NULLs kept).
WITH fact AS ({event_fact}),
per AS (
    SELECT brand, count(*) AS mentions,
           arg_max({'p': parent_company, 'c': brand_category},
                   (published_at IS NOT NULL, coalesce(published_at, TIMESTAMP '0001-01-01'), sentiment_event_id)) AS a
    FROM fact GROUP BY brand
)
SELECT brand, mentions, a.p AS parent_company, a.c AS brand_category FROM per
