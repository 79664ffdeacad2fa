SELECT post_id, arrived_at, created_at, user_id, lang, text, repost_of, 'no_text' AS reason FROM feed_posts WHERE text IS NULL
