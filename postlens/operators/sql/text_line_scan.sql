SELECT source, line_id, row_number() OVER (PARTITION BY source ORDER BY line_id) AS line_pos,
       regexp_replace(line, '\r$', '') AS line
FROM (SELECT 'geo' AS source, line_id, line FROM geo_lines
      UNION ALL SELECT 'review', line_id, line FROM review_lines)
