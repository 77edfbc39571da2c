-- Staged news articles: rows with an id, labels NFC-normalised and upper-cased.
SELECT article_id, publication, upper(nfc_normalize(brand)) AS brand,
       upper(nfc_normalize(parent_company)) AS parent_company,
       upper(nfc_normalize(brand_category)) AS brand_category,
       headline, body, url, published_at, sentiment_score, source, ingested_at
FROM ({news_articles_rows}) WHERE article_id IS NOT NULL
