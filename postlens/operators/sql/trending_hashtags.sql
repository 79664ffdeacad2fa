WITH posts AS (
  -- posts with text; tokens split on U+0020 with trailing empties dropped;
  -- length in UTF-16 code units; tags are hashtag tokens without the '#'
  SELECT *,
         CASE WHEN text = '' THEN ['']
              WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(text, ' '), ' ') END AS toks,
         CAST(length(regexp_replace(text, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) AS INTEGER) AS n_chars
  FROM feed_posts WHERE text IS NOT NULL
), measured AS (
  SELECT *, CAST(len(toks) AS INTEGER) AS n_words,
         list_transform(list_filter(toks, lambda t: starts_with(t, '#')), lambda t: substr(t, 2)) AS tags,
         epoch_us(arrived_at) // 1000000 AS sec,
         epoch_us(arrived_at) // 30000000 * 30 AS pane
  FROM posts
)
, window_tags AS (
  SELECT w, tag, count(*) AS n
  FROM (SELECT unnest(list_transform(range(10), lambda k: pane - 30 * k)) AS w, tag
        FROM (SELECT pane, unnest(tags) AS tag FROM measured))
  GROUP BY w, tag
), growth AS (
  SELECT c.w, c.tag, c.n, coalesce(p.n, 0) AS n_prev, c.n - coalesce(p.n, 0) AS growth
  FROM window_tags c LEFT JOIN window_tags p ON p.tag = c.tag AND p.w = c.w - 300
)
SELECT to_timestamp(w) AS window_start, to_timestamp(w + 300) AS window_end,
       CAST(rank AS INTEGER) AS rank, tag, n, n_prev, growth
FROM (SELECT *, row_number() OVER (PARTITION BY w ORDER BY growth DESC, tag) AS rank FROM growth)
WHERE rank <= 10
