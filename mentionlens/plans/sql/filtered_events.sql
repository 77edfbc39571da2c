-- December reddit events of two brands in the positive and negative categories.
WITH fact AS ({event_fact})
SELECT sentiment_event_id, brand, source, sentiment_category, published_at, sentiment_score FROM fact
WHERE published_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31' AND brand IN ('FIZZBOLT', 'LUMORA')
  AND source IN ('reddit') AND sentiment_category IN ('positive', 'negative')
