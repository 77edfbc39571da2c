-- Communities whose exact median upvotes lie outside [0, 20].
SELECT subreddit, count(*) AS row_count, quantile_cont(upvotes, 0.5) AS median_upvotes
FROM forum_posts WHERE upvotes IS NOT NULL GROUP BY subreddit
HAVING quantile_cont(upvotes, 0.5) < 0 OR quantile_cont(upvotes, 0.5) > 20
