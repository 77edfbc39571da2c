-- Article URLs outside the business and markets sections.
SELECT url, brand, ingested_at FROM news_articles
WHERE NOT coalesce(url LIKE 'https://%.example/business/%' OR url LIKE 'https://%.example/markets/%', true)
