SELECT label AS node_label, target_id AS node_key, count(DISTINCT event_id) AS event_count,
       min(occurred_at) AS first_seen_at
FROM belongs
ANTI JOIN good_node_rows known ON known.node_label = label AND known.node_key = target_id
ANTI JOIN live ON label = 'WorkOrder' AND live.work_order_id = target_id
WHERE label NOT IN ('Thread', 'Agent') GROUP BY 1, 2
