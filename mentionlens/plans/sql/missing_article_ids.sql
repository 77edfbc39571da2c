-- Articles landed without an id.
SELECT url, brand, ingested_at FROM news_articles WHERE article_id IS NULL
