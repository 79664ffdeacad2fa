WITH lines AS (
  -- one trailing CR dropped; split at each two-spaces-tab with trailing empty parts dropped
  SELECT line_id, source_file, line_no, line,
         string_split_regex(regexp_replace(regexp_replace(line, '\r$', ''), '(  \t)+$', ''), '  \t') AS parts
  FROM review_lines
), parsed AS (
  SELECT *, parts[1] AS sentence,
         regexp_replace(regexp_replace(parts[2], '^[\p{Cc} ]+', ''), '[\p{Cc} ]+$', '') AS raw_label
  FROM lines
), checked AS (
  SELECT *,
         CASE WHEN len(parts) >= 2
                   AND regexp_full_match(raw_label, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(raw_label AS DOUBLE) END AS v
  FROM parsed
), valid AS (
  SELECT line_id, sentence, CASE WHEN v = 0 THEN 0.0 ELSE 1.0 END AS label
  FROM checked WHERE v = 0 OR v = 1
)
SELECT line_id, sentence, label FROM valid
