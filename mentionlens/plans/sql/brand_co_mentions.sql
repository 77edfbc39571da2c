-- Pairs of brands that share posts or articles.
WITH i AS (SELECT DISTINCT source, url, brand FROM ({mention_brands}) WHERE brand IS NOT NULL),
totals AS (SELECT brand, count(*) AS items FROM i GROUP BY brand),
pairs AS (
    SELECT a.brand AS brand_a, b.brand AS brand_b, count_if(a.source = 'reddit')::BIGINT AS shared_posts, count_if(a.source = 'news')::BIGINT AS shared_articles
    FROM i a JOIN i b ON a.source = b.source AND a.url = b.url AND a.brand < b.brand GROUP BY ALL
)
SELECT pairs.*, a.items AS items_a, b.items AS items_b, (shared_posts + shared_articles) / (a.items + b.items - shared_posts - shared_articles) AS overlap
FROM pairs JOIN totals a ON a.brand = brand_a JOIN totals b ON b.brand = brand_b
