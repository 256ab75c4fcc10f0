SELECT DISTINCT oid AS sales_order_item_id, seq_no, product_no AS part_id, order_qty AS required_quantity,
       order_due_date AS item_requested_due_date
FROM salesorder WHERE order_due_date BETWEEN '2025-10-01' AND '2025-11-30'
