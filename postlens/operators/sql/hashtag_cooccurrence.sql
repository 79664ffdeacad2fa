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
, tagsets AS (
  SELECT row_number() OVER () AS rid, list_distinct(tags) AS s FROM measured
), exploded AS (
  SELECT rid, unnest(s) AS tag FROM tagsets
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n
FROM exploded a JOIN exploded b ON a.rid = b.rid AND a.tag < b.tag
GROUP BY a.tag, b.tag
