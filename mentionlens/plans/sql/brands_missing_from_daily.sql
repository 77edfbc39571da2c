-- Fact brands absent from the daily mart.
WITH fact AS ({event_fact}), daily AS ({daily_sentiment})
SELECT DISTINCT brand FROM fact WHERE brand IS NOT NULL AND brand NOT IN (SELECT brand FROM daily WHERE brand IS NOT NULL)
