SELECT input_table, node_label, @strip(offered) AS node_key, count(*) AS row_count
FROM (SELECT 'salesorder' AS input_table, 'SalesOrderItem' AS node_label, oid AS offered FROM salesorder
      UNION ALL SELECT 'material', 'Part', part_no FROM material
      UNION ALL SELECT 'kanban_produceinstruction', 'WorkOrder', work_order_no FROM live
      UNION ALL SELECT 'workcenter', 'WorkCenter', work_center_id FROM workcenter
      UNION ALL SELECT 'event_types', 'EventType', event_type FROM event_types
      UNION ALL SELECT 'shop_events', 'Event', event_id FROM accepted
      UNION ALL SELECT 'node_rows', node_label, node_key FROM good_node_rows
                WHERE node_label IN ('SalesOrder', 'SalesOrderItem', 'Part', 'WorkOrder', 'WorkCenter',
                                     'ProductionReport', 'ProductSegment', 'System', 'OutsourcedGoodsReceipt'))
WHERE node_key IS NOT NULL GROUP BY ALL HAVING count(*) > 1
