-- Each brand's share of all mentions and of its parent's mentions.
WITH m AS ({brand_metrics})
SELECT brand, parent_company, brand_category, total_mentions,
       round(total_mentions * 100.0 / sum(total_mentions) OVER () * 100) / 100 AS share_of_voice_pct,
       round(total_mentions * 100.0 / sum(total_mentions) OVER (PARTITION BY parent_company) * 100) / 100 AS share_within_parent
FROM m
