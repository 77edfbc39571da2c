-- The most common community of landed posts.
SELECT subreddit, count(*) AS row_count, subreddit IN ('snackhall', 'sodatalk') AS passed
FROM forum_posts WHERE subreddit IS NOT NULL GROUP BY subreddit ORDER BY row_count DESC, subreddit LIMIT 1
