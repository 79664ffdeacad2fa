SELECT post_id, arrived_at, text FROM feed_posts
