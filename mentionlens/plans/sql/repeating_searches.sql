-- Searches of which fewer than nine in ten results are new posts.
SELECT query, count(DISTINCT id) AS distinct_ids, count(*) AS row_count, count(DISTINCT id) / count(*) AS unique_ratio
FROM post_payloads GROUP BY query HAVING count(DISTINCT id) / count(*) < 0.9
