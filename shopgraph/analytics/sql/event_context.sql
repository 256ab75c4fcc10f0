WITH combined AS (
    FROM happenings
    LEFT JOIN (SELECT event_id, target_id AS agent_id FROM belongs WHERE rel_type = 'PERFORMED_BY') USING (event_id)
    LEFT JOIN (SELECT event_id, target_id AS system_name FROM belongs WHERE rel_type = 'RECORDED_IN') USING (event_id)
    LEFT JOIN (SELECT event_id, target_id AS work_order_id FROM belongs WHERE rel_type = 'RELATES_TO') USING (event_id)
    LEFT JOIN (SELECT event_id, target_id AS segment_id FROM belongs WHERE rel_type = 'AT_SEGMENT') USING (event_id)
    LEFT JOIN (SELECT event_id, target_id AS produced FROM belongs WHERE rel_type = 'PRODUCES') USING (event_id)
    LEFT JOIN (SELECT event_id, target_id AS used FROM belongs WHERE rel_type = 'USES') USING (event_id)
), receipts AS (
    SELECT node_key, given['status'] AS status FROM file_nodes WHERE node_label = 'OutsourcedGoodsReceipt'
)
SELECT event_id, event_type, occurred_at, agent_id, agent_role, system_name,
       (SELECT given['type'] FROM file_nodes WHERE node_label = 'System' AND node_key = system_name) AS system_type,
       work_order_id, segment_id, sequence AS segment_seq,
       produced AS produced_receipt_id, (SELECT status FROM receipts WHERE node_key = produced) AS produced_status,
       used AS used_receipt_id, (SELECT status FROM receipts WHERE node_key = used) AS used_status
FROM combined LEFT JOIN {load_agents} USING (agent_id) LEFT JOIN segments USING (segment_id)
