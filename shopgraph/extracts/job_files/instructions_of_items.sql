-- The live instructions that serve the order lines in the id view "items".
FROM kanban_produceinstruction
|> WHERE schedule_type = :schedule_type AND is_mark_as_delete = :delete_flag
|> LEFT SEMI JOIN items ON order_oid = salesOrderItemId
|> EXTEND actual_start_time <> :unset AS started, actual_end_time <> :unset AS ended
|> SELECT work_order_no AS workOrderId, work_order_no AS workOrderNo,
          IF(started, IF(ended, 'completed', 'in_progress'), 'released') AS workOrderStatus,
          request_quantity AS workOrderQuantityPlanned
