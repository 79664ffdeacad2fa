SELECT post_id, arrived_at, created_at, user_id, lang, text, repost_of FROM feed_posts WHERE text IS NOT NULL
