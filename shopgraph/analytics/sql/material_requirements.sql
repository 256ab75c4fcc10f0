WITH exploded AS MATERIALIZED (FROM {bom_explosion})
SELECT part_id, date_trunc('month', order_due_date)::DATE AS due_month, sum(order_qty * total_quantity) AS required_qty,
       count(DISTINCT item_id) AS line_count
FROM order_lines
JOIN (SELECT part_id AS product, min(bom_uuid) AS root_uuid FROM exploded WHERE depth = 0 GROUP BY 1)
    ON product = @strip(product_no)
JOIN exploded USING (root_uuid)
WHERE order_qty > 0 AND order_due_date IS NOT NULL AND is_leaf AND depth > 0 AND part_id IS NOT NULL
  AND total_quantity IS NOT NULL
GROUP BY 1, 2
