-- Post payloads whose id was never ingested.
SELECT * FROM post_payloads p
WHERE NOT EXISTS (SELECT 1 FROM forum_posts f WHERE f.post_id IS NOT NULL AND f.post_id = p.id)
