SELECT post_id, arrived_at, to_timestamp(pane - 30 * k) AS window_start,
       to_timestamp(pane - 30 * k + 300) AS window_end
FROM (SELECT post_id, arrived_at, epoch_us(arrived_at) // 30000000 * 30 AS pane,
             unnest(range(10)) AS k
      FROM feed_posts WHERE text IS NOT NULL)
