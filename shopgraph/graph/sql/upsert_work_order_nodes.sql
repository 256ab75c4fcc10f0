SELECT node_key AS work_order_id, coalesce(given['status'], status) AS status,
       IF(given['qtyPlanned'] IS NULL, request_quantity, @number(given['qtyPlanned'])) AS qty_planned,
       given['partId'] AS part_id, @date(given['startDate']) AS start_date, @date(given['dueDate']) AS due_date
FROM (SELECT work_order_id AS node_key, status, request_quantity FROM planned_work_orders)
FULL JOIN (FROM file_nodes WHERE node_label = 'WorkOrder') USING (node_key)
