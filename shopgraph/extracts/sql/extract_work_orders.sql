SELECT work_order_no AS work_order_id, work_order_no, status AS work_order_status,
       request_quantity AS work_order_quantity_planned
FROM live WHERE order_oid IN (SELECT @strip(sales_order_item_id) FROM {extract_sales_order_items})
