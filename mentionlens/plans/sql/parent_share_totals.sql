-- Parent companies whose brands' rounded shares do not total 100.
WITH v AS ({share_of_voice})
SELECT parent_company, count(*) AS brand_rows, round(sum(share_within_parent), 2) AS share_total
FROM v GROUP BY parent_company HAVING round(sum(share_within_parent), 2) <> 100
