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
, lags AS (
  SELECT pane, (epoch_us(arrived_at) - epoch_us(created_at)) / 1e6 AS lag FROM measured
)
SELECT to_timestamp(w) AS window_start, to_timestamp(w + 300) AS window_end, count(*) AS posts,
       count(lag) AS timed, count(*) FILTER (WHERE lag > 60) AS late, max(lag) AS max_lag_s
FROM (SELECT unnest(list_transform(range(10), lambda k: pane - 30 * k)) AS w, lag FROM lags)
GROUP BY w
