SELECT line_id,
       regexp_extract(regexp_replace(regexp_replace(line, '\r$', ''), ',+$', ''), '([^,]*)$', 1) AS last_field
FROM geo_lines
