-- Distinct landed brand spellings against the 50 taxonomy brands.
SELECT count(DISTINCT brand) AS distinct_values, count(brand) AS non_null_rows,
       count(DISTINCT brand) * 1.0 / count(brand) AS unique_ratio, count(DISTINCT brand) <= 50 AS passed
FROM forum_posts
