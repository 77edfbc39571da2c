-- Daily comment totals per community whose log change breaks from the previous week.
WITH daily AS (
    SELECT subreddit, CAST(created_at AS DATE) AS metric_day, sum(comments_count) AS metric_value
    FROM forum_posts GROUP BY subreddit, CAST(created_at AS DATE)
),
d AS (
    SELECT *, (CASE WHEN metric_value IS NULL OR metric_value = 0 THEN 0.0 ELSE ln(metric_value) END)
              - (CASE WHEN lag(metric_value) OVER w IS NULL OR lag(metric_value) OVER w = 0 THEN 0.0
                      ELSE ln(lag(metric_value) OVER w) END) AS diff
    FROM daily WINDOW w AS (PARTITION BY subreddit ORDER BY metric_day ASC NULLS LAST)
),
s AS (
    SELECT *, (diff - avg(diff) OVER f) / nullif(stddev_samp(diff) OVER f, 0) AS sigma
    FROM d WINDOW f AS (PARTITION BY subreddit ORDER BY metric_day ASC NULLS LAST ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT subreddit, metric_day, CAST(metric_value AS BIGINT) AS metric_value, diff, sigma FROM s
WHERE metric_day >= DATE '2025-12-22' AND metric_day < DATE '2026-01-05' AND abs(sigma) > 3
