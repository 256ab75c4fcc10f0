FROM (SELECT node_label, node_key, property,
             CASE WHEN property = 'key' THEN node_key WHEN kind = '' THEN cell END AS text_value,
             CASE kind WHEN '#' THEN @number(cell) WHEN '##' THEN @integer(cell) END AS number_value,
             CASE kind WHEN '%%' THEN @time(cell) WHEN '%' THEN @date(cell) END AS time_value
      FROM last_cells)
WHERE text_value IS NOT NULL OR number_value IS NOT NULL OR time_value IS NOT NULL
