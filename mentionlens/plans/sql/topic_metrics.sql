-- Per brand and topic over the last 30 days, topics tagged by keyword substrings.
WITH fact AS ({event_fact}),
recent AS (
    SELECT *, lower(headline || ' ' || coalesce(body_text, '')) AS t FROM fact
    WHERE published_at >= TIMESTAMP '2025-12-06 00:00:00'
),
tagged AS (
    SELECT r.*, k.topic FROM recent r JOIN (VALUES
        ('Product Launch', ['new', 'launch', 'debut']),
        ('Pricing', ['price', 'expensive', 'cheap', 'value']),
        ('Quality Issues', ['recall', 'defect', 'quality', 'problem']),
        ('Sustainability', ['sustain', 'green', 'eco', 'environment', 'plastic']),
        ('Health & Nutrition', ['health', 'sugar', 'calor', 'diet', 'nutrition']),
        ('Marketing & Advertising', ['ad', 'commercial', 'campaign', 'super bowl']),
        ('Brand Comparison', ['vs', 'versus', 'better than', 'compared to']),
        ('Taste & Flavor', ['taste', 'flavor', 'delicious', 'yum'])) AS k(topic, words)
      ON len(list_filter(k.words, lambda w: contains(r.t, w))) > 0
)
SELECT brand, parent_company, topic, count(*) AS mention_count,
       count(*) FILTER (WHERE source = 'reddit') AS reddit_mentions,
       count(*) FILTER (WHERE source = 'news') AS news_mentions,
       max(published_at) AS latest_mention,
       count(*) FILTER (WHERE published_at >= TIMESTAMP '2025-12-29 00:00:00') AS mentions_last_7d,
       count(*) FILTER (WHERE published_at >= TIMESTAMP '2025-12-22 00:00:00') AS mentions_last_14d,
       round(CAST(sum(CAST(CAST(sentiment_score AS VARCHAR) AS DECIMAL(38,17))) AS DOUBLE) / count(sentiment_score) * 1000) / 1000 AS avg_sentiment,
       count(*) FILTER (WHERE sentiment_category = 'positive') AS positive_mentions,
       count(*) FILTER (WHERE sentiment_category = 'negative') AS negative_mentions,
       round(CAST(sum(CAST(engagement_count AS DECIMAL(38,17))) AS DOUBLE) / count(engagement_count)) AS avg_engagement,
       max(engagement_count) AS max_engagement
FROM tagged GROUP BY brand, parent_company, topic
