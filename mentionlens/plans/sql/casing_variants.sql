-- Brand spellings that differ only by letter case.
SELECT lower(brand) AS lower_value, count(*) AS variants
FROM (SELECT DISTINCT brand FROM forum_posts WHERE brand IS NOT NULL)
GROUP BY lower(brand) HAVING count(*) > 1
