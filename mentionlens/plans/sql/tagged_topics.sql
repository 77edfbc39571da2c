-- Recent fact events tagged with topics by keyword substrings.
WITH fact AS ({event_fact}),
recent AS (
    SELECT *, lower(headline || ' ' || coalesce(body_text, '')) AS t FROM fact
    WHERE published_at >= TIMESTAMP '2025-12-06 00:00:00'
)
SELECT r.sentiment_event_id, r.brand, r.parent_company, k.topic, r.source, r.published_at, r.sentiment_score,
       r.sentiment_category, r.engagement_count
FROM recent r JOIN (VALUES
    ('Product Launch', ['new', 'launch', 'debut']),
    ('Pricing', ['price', 'expensive', 'cheap', 'value']),
    ('Quality Issues', ['recall', 'defect', 'quality', 'problem']),
    ('Sustainability', ['sustain', 'green', 'eco', 'environment', 'plastic']),
    ('Health & Nutrition', ['health', 'sugar', 'calor', 'diet', 'nutrition']),
    ('Marketing & Advertising', ['ad', 'commercial', 'campaign', 'super bowl']),
    ('Brand Comparison', ['vs', 'versus', 'better than', 'compared to']),
    ('Taste & Flavor', ['taste', 'flavor', 'delicious', 'yum'])) AS k(topic, words)
  ON len(list_filter(k.words, lambda w: contains(r.t, w))) > 0
