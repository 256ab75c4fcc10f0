SELECT order_no AS sales_order_id, order_no, min(create_datetime) AS order_date,
       min(order_due_date) AS order_requested_due_date, 'TWD' AS currency, min(customer_code) AS customer_id,
       'confirmed' AS sales_order_status
FROM salesorder WHERE order_due_date BETWEEN '2025-10-01' AND '2026-11-30' GROUP BY order_no
