SELECT node_key AS item_id, IF(given['lineNo'] IS NULL, @integer(seq_no), @integer(given['lineNo'])) AS line_no,
       coalesce(given['partId'], nullif(product_no, '')) AS part_id,
       IF(given['qtyOrdered'] IS NULL, order_qty, @number(given['qtyOrdered'])) AS qty_ordered,
       coalesce(@date(given['dueDate']), order_due_date) AS due_date, oid IS NOT NULL AS in_extract,
       coalesce(lines, 0) AS amendments
FROM (SELECT *, item_id AS node_key FROM order_lines)
FULL JOIN (SELECT node_key, given, count(*) AS lines FROM file_nodes JOIN good_node_rows USING (node_label, node_key)
           WHERE node_label = 'SalesOrderItem' GROUP BY ALL) USING (node_key)
