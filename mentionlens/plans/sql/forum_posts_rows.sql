SELECT * FROM forum_posts
