-- Days from the first landed post up to as_of, excluded.
SELECT CAST(d AS DATE) AS date_day
FROM (SELECT min(CAST(created_at AS DATE)) AS lo FROM forum_posts) b,
     range(b.lo, DATE '2026-01-05', INTERVAL 1 DAY) r(d)
