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
)
SELECT line_id, px AS x, py AS y, clean AS line FROM points
WHERE px IS NOT NULL AND py IS NOT NULL
  AND (px NOT BETWEEN -180 AND 180 OR py NOT BETWEEN -90 AND 90)
