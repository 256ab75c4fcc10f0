SELECT work_order_id, status AS source_status,
       CASE WHEN is_complete THEN 'completed' WHEN NOT is_complete THEN 'in_progress'
            ELSE 'released' END AS trace_status,
       last_event_at
FROM planned_work_orders
FULL JOIN (SELECT target_id AS work_order_id, bool_or(event_type = 'CompleteWorkOrder') AS is_complete,
                  max(occurred_at) AS last_event_at
           FROM belongs WHERE rel_type = 'RELATES_TO' GROUP BY 1) USING (work_order_id)
WHERE source_status IS DISTINCT FROM trace_status
