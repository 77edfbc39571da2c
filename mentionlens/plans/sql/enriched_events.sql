-- Every fact event with source and brand dimension attributes.
WITH fact AS ({event_fact}),
brands AS ({brand_dimension}),
sources AS (SELECT * FROM (VALUES (1, 'reddit', 'Social Media'), (2, 'news', 'News Media')) s(source_key, source_name, source_type))
SELECT f.sentiment_event_id, f.brand, f.source_key, s.source_name, s.source_type,
       b.parent_company AS dim_parent_company, b.category AS dim_category, f.published_date, f.sentiment_score
FROM fact f LEFT JOIN sources s ON f.source_key = s.source_key LEFT JOIN brands b ON f.brand_key = b.brand_key
