-- Posts whose title and body are not different (NULL in one of them fails).
SELECT post_id, brand, ingested_at, title FROM forum_posts
WHERE NOT (title IS NULL AND body IS NULL) AND (title IS NULL OR body IS NULL OR title = body)
