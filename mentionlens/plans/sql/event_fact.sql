-- The event fact: keyed unified content, latest valid copy per event id.
WITH unified AS ({unified_base}),
candidates AS (
    SELECT *, CASE WHEN headline IS NULL THEN 'NULL_HEADLINE' ELSE 'VALID' END AS quality_flag,
           row_number() OVER (PARTITION BY sentiment_event_id ORDER BY ingested_at DESC, row_num) AS rn
    FROM unified WHERE sentiment_score BETWEEN -1 AND 1
)
SELECT sentiment_event_id, brand_key, source_key, content_id, creator, brand, parent_company,
       brand_category, headline, body_text, engagement_count, sentiment_score, sentiment_category,
       published_at, source, subreddit, ingested_at,
       CAST(published_at AS DATE) AS published_date,
       CAST(year(published_at) AS BIGINT) AS published_year,
       CAST(month(published_at) AS BIGINT) AS published_month,
       CAST(dayofweek(published_at) AS BIGINT) AS published_day_of_week,
       CAST(hour(published_at) AS BIGINT) AS published_hour,
       quality_flag
FROM candidates WHERE rn = 1 AND quality_flag = 'VALID'
