-- Every raw mention with the taxonomy brand that its label stands for.
WITH raw AS (
    SELECT 'reddit' AS source, brand AS label, url, ingested_at FROM forum_posts
    UNION ALL SELECT 'news', brand, url, ingested_at FROM news_articles
), names AS (
    SELECT replace(lower(replace(nfc_normalize(trim(brand_name, chr(160) || ' ')), 'ẞ', 'ß')), 'ß', 'ss') AS key, min(brand_name) AS brand FROM brand_taxonomy GROUP BY 1
)
SELECT source, url, ingested_at, names.brand
FROM raw LEFT JOIN names ON key = replace(lower(replace(nfc_normalize(trim(label, chr(160) || ' ')), 'ẞ', 'ß')), 'ß', 'ss')
