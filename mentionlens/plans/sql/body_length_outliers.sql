-- Post bodies outside 1 to 10,000 characters.
SELECT post_id, brand, ingested_at, CAST(length(body) AS INTEGER) AS body_length FROM forum_posts
WHERE length(body) < 1 OR length(body) > 10000
