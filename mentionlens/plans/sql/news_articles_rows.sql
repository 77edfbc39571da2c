SELECT * FROM news_articles
