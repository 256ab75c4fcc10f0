WITH typed AS (
    SELECT node_label, node_key, property, row_no, load_no, IF(kind = '', cell, NULL) AS text_value,
           CASE kind WHEN '#' THEN @number(cell) WHEN '##' THEN @integer(cell) END AS number_value,
           CASE kind WHEN '%%' THEN @time(cell) WHEN '%' THEN @date(cell) END AS time_value
    FROM good_node_rows JOIN given_cells USING (row_no) WHERE property <> 'key'
), changes AS (
    FROM typed WINDOW along AS (PARTITION BY node_label, node_key, property ORDER BY row_no)
    QUALIFY text_value IS DISTINCT FROM lag(text_value) OVER along
         OR number_value IS DISTINCT FROM lag(number_value) OVER along
         OR time_value IS DISTINCT FROM lag(time_value) OVER along
)
SELECT node_label, node_key, property, row_no AS from_row_no, load_no,
       lead(row_no) OVER (PARTITION BY node_label, node_key, property ORDER BY row_no) AS to_row_no,
       text_value, number_value, time_value
FROM changes
