-- (post_id, brand) keys landed more than once.
SELECT post_id, brand, count(*) AS copies FROM forum_posts
GROUP BY post_id, brand HAVING count(*) > 1
