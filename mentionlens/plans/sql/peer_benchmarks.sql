-- Category and parent benchmarks per brand.
WITH m AS ({brand_metrics}),
s AS (SELECT *, round(total_mentions * 100.0 / sum(total_mentions) OVER () * 100) / 100 AS share_of_voice_pct FROM m),
w AS (
    SELECT *,
           CAST(sum(CAST(CAST(avg_sentiment AS VARCHAR) AS DECIMAL(38,17))) OVER (PARTITION BY brand_category) AS DOUBLE)
               / count(avg_sentiment) OVER (PARTITION BY brand_category) AS cat_sent,
           CAST(sum(CAST(total_mentions AS DECIMAL(38,17))) OVER (PARTITION BY brand_category) AS DOUBLE)
               / count(total_mentions) OVER (PARTITION BY brand_category) AS cat_ment,
           CAST(sum(CAST(CAST(share_of_voice_pct AS VARCHAR) AS DECIMAL(38,17))) OVER (PARTITION BY brand_category) AS DOUBLE)
               / count(share_of_voice_pct) OVER (PARTITION BY brand_category) AS cat_sov,
           CAST(sum(total_mentions) OVER (PARTITION BY parent_company) AS BIGINT) AS parent_total_mentions,
           CAST(sum(CAST(CAST(avg_sentiment AS VARCHAR) AS DECIMAL(38,17))) OVER (PARTITION BY parent_company) AS DOUBLE)
               / count(avg_sentiment) OVER (PARTITION BY parent_company) AS par_sent
    FROM s
)
SELECT brand, parent_company, brand_category, round(cat_sent * 1000) / 1000 AS category_avg_sentiment,
       round(cat_ment) AS category_avg_mentions, round(cat_sov * 100) / 100 AS category_avg_sov,
       parent_total_mentions, round(par_sent * 1000) / 1000 AS parent_avg_sentiment,
       CASE WHEN avg_sentiment > cat_sent + 0.1 THEN 'OUTPERFORMING'
            WHEN avg_sentiment < cat_sent - 0.1 THEN 'UNDERPERFORMING' ELSE 'AT_PAR' END AS sentiment_vs_category
FROM w
