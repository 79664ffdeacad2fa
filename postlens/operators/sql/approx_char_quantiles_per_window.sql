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
, per_window AS (
  SELECT unnest(list_transform(range(10), lambda k: pane - 30 * k)) AS w, n_chars FROM measured
), ranked AS (
  SELECT w, n_chars, row_number() OVER (PARTITION BY w ORDER BY n_chars) AS r,
         count(*) OVER (PARTITION BY w) AS total
  FROM per_window
)
SELECT to_timestamp(w) AS window_start, to_timestamp(w + 300) AS window_end, max(total) AS posts,
       CAST(min(n_chars) FILTER (WHERE r >= greatest(ceil(total * 0.5), 1)) AS INTEGER) AS p50,
       CAST(min(n_chars) FILTER (WHERE r >= greatest(ceil(total * 0.9), 1)) AS INTEGER) AS p90,
       CAST(min(n_chars) FILTER (WHERE r >= greatest(ceil(total * 0.99), 1)) AS INTEGER) AS p99
FROM ranked GROUP BY w
