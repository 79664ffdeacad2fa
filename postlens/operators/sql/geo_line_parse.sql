WITH lines AS (
  -- one trailing carriage return dropped; first two comma fields as numbers
  SELECT line_id, source_file, line_no, line, clean,
         CASE WHEN regexp_full_match(trim(f[1], ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(f[1], ' ') AS DOUBLE) END AS px0,
         CASE WHEN len(f) >= 2 AND regexp_full_match(trim(f[2], ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(f[2], ' ') AS DOUBLE) END AS py0
  FROM (SELECT *, string_split(clean, ',') AS f
        FROM (SELECT *, regexp_replace(line, '\r$', '') AS clean FROM geo_lines))
), points AS (
  SELECT *, CASE WHEN isfinite(px0) THEN px0 END AS px, CASE WHEN isfinite(py0) THEN py0 END AS py
  FROM lines
), parsed AS (
  SELECT *, regexp_matches(clean, '^([^,]*),([^,]*),([^,]*),([^,]*),(?:([01]),)?(.*)$', 's') AS m,
         regexp_extract(clean, '^([^,]*),([^,]*),([^,]*),([^,]*),(?:([01]),)?(.*)$',
                        ['x', 'y', 'ts', 'usr', 'spam', 'msg'], 's') AS g,
         regexp_extract(regexp_replace(clean, ',+$', ''), '([^,]*)$', 1) AS last_field
  FROM points
), checked AS (
  SELECT *,
         CASE WHEN clean = '' THEN 'empty line'
              WHEN NOT m THEN 'too few fields'
              WHEN px IS NULL THEN 'x is not a finite number'
              WHEN py IS NULL THEN 'y is not a finite number'
              WHEN NOT regexp_full_match(g.ts, '[0-9]+') THEN 'timestamp is not a digit string'
              WHEN TRY_CAST(g.ts AS BIGINT) IS NULL THEN 'timestamp out of range'
              WHEN NOT regexp_full_match(g.usr, '[0-9]+') THEN 'user is not a digit string'
              WHEN TRY_CAST(g.usr AS BIGINT) IS NULL THEN 'user out of range'
         END AS reason
  FROM parsed
)
SELECT line_id, px AS x, py AS y, TRY_CAST(g.ts AS BIGINT) AS ts_ms, TRY_CAST(g.usr AS BIGINT) AS user_id,
       TRY_CAST(nullif(g.spam, '') AS INTEGER) AS spam, g.msg AS message, last_field
FROM checked WHERE reason IS NULL
