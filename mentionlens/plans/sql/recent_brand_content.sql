-- The collection policy over the landed archive.
WITH p AS (
    SELECT *, upper(trim(nfc_normalize(brand), ' ' || chr(160))) AS label FROM forum_posts WHERE brand IS NOT NULL
),
p1 AS (SELECT *, row_number() OVER (PARTITION BY post_id, label ORDER BY ingested_at DESC) AS k FROM p),
p2 AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY upvotes DESC NULLS LAST, post_id) AS r FROM p1
       WHERE k = 1 AND created_at BETWEEN TIMESTAMP '2025-12-06 00:00:00' AND TIMESTAMP '2026-01-05 00:00:00'),
a AS (
    SELECT *, upper(trim(nfc_normalize(brand), ' ' || chr(160))) AS label FROM news_articles WHERE brand IS NOT NULL
),
a1 AS (SELECT *, row_number() OVER (PARTITION BY url, label ORDER BY ingested_at DESC) AS k FROM a),
a2 AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY published_at DESC, url) AS r FROM a1
       WHERE k = 1 AND published_at BETWEEN TIMESTAMP '2025-12-22 00:00:00' AND TIMESTAMP '2026-01-05 00:00:00')
SELECT 'reddit' AS source, label AS brand, post_id AS content_id, created_at AS ts, CAST(r AS INTEGER) AS rank_no FROM p2 WHERE r <= 30
UNION ALL
SELECT 'news', label, url, published_at, CAST(r AS INTEGER) FROM a2 WHERE r <= 20
