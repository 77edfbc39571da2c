-- Brands per taxonomy segment against the 10-25 range.
SELECT segment, count(*) AS row_count, count(*) BETWEEN 10 AND 25 AS passed FROM brand_taxonomy GROUP BY segment
