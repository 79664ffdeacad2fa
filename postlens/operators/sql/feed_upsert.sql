SELECT post_id, r.arrived_at, r.created_at, r.user_id, r.lang, r.text, r.repost_of, deliveries
FROM (SELECT post_id,
             arg_min({'arrived_at': arrived_at, 'created_at': created_at, 'user_id': user_id,
                      'lang': lang, 'text': text, 'repost_of': repost_of}, arrived_at) AS r,
             count(*) AS deliveries
      FROM feed_posts WHERE text IS NOT NULL GROUP BY post_id)
