SELECT post_id, arrived_at,
       to_timestamp(epoch_us(arrived_at) // 1000000) AS batch_start,
       to_timestamp(epoch_us(arrived_at) // 1000000 + 1) AS batch_end
FROM feed_posts WHERE text IS NOT NULL
