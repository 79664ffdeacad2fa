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
), seconds AS (
  SELECT sec, count(*) AS posts, CAST(sum(n_chars) AS BIGINT) AS chars,
         CAST(sum(n_words) AS BIGINT) AS words
  FROM measured GROUP BY sec
), windows AS (
  SELECT w, count(*) AS posts, CAST(sum(n_chars) AS BIGINT) AS chars,
         CAST(sum(n_words) AS BIGINT) AS words
  FROM (SELECT unnest(list_transform(range(10), lambda k: pane - 30 * k)) AS w, n_chars, n_words
        FROM measured)
  GROUP BY w
), window_tags AS (
  SELECT w, tag, count(*) AS n
  FROM (SELECT unnest(list_transform(range(10), lambda k: pane - 30 * k)) AS w, tag
        FROM (SELECT pane, unnest(tags) AS tag FROM measured))
  GROUP BY w, tag
),
second_tags AS (
  SELECT sec, tag, count(*) AS n FROM (SELECT sec, unnest(tags) AS tag FROM measured) GROUP BY sec, tag
),
second_top AS (
  SELECT sec, list({'tag': tag, 'n': n} ORDER BY rank) AS top_tags
  FROM (SELECT *, row_number() OVER (PARTITION BY sec ORDER BY n DESC, tag) AS rank FROM second_tags)
  WHERE rank <= 10 GROUP BY sec
),
window_top AS (
  SELECT w, list({'tag': tag, 'n': n} ORDER BY rank) AS top_tags
  FROM (SELECT *, row_number() OVER (PARTITION BY w ORDER BY n DESC, tag) AS rank FROM window_tags)
  WHERE rank <= 10 GROUP BY w
)
SELECT 'second' AS scope, to_timestamp(s.sec) AS window_start, to_timestamp(s.sec + 1) AS window_end,
       posts, CAST(chars // posts AS BIGINT) AS avg_chars, CAST(words // posts AS BIGINT) AS avg_words,
       coalesce(t.top_tags, []::STRUCT(tag VARCHAR, n BIGINT)[]) AS top_tags
FROM seconds s LEFT JOIN second_top t ON s.sec = t.sec
UNION ALL
SELECT 'window', to_timestamp(x.w), to_timestamp(x.w + 300), posts,
       CAST(chars // posts AS BIGINT), CAST(words // posts AS BIGINT),
       coalesce(t.top_tags, []::STRUCT(tag VARCHAR, n BIGINT)[])
FROM windows x LEFT JOIN window_top t ON x.w = t.w
