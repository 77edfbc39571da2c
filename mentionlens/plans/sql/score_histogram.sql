-- Scores in 30 equal bins on [-1, 1], empty bins included.
WITH fact AS ({event_fact}),
binned AS (
    SELECT CAST(least(30, floor((sentiment_score + 1) * 15) + 1) AS INTEGER) AS bin, count(*) AS n
    FROM fact GROUP BY 1
)
SELECT CAST(r.range AS INTEGER) AS bin, -1 + (r.range - 1) / 15.0 AS lower, -1 + r.range / 15.0 AS upper,
       CAST(coalesce(b.n, 0) AS BIGINT) AS event_count
FROM range(1, 31) r LEFT JOIN binned b ON b.bin = r.range
