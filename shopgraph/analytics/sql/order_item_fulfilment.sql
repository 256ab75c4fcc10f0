WITH served AS (
    SELECT item_id, work_order_id, min(occurred_at)::DATE AS finish
    FROM live
    LEFT JOIN belongs ON target_id = work_order_id AND rel_type = 'RELATES_TO' AND event_type = 'CompleteWorkOrder'
    WHERE work_order_id IS NOT NULL GROUP BY 1, 2
)
SELECT *, CASE WHEN work_orders = 0 THEN 'unplanned' WHEN finished_on > due_date THEN 'late'
               WHEN finished_on IS NOT NULL THEN 'on_time' WHEN due_date < '2026-01-01' THEN 'overdue'
               ELSE 'open' END AS item_state
FROM (SELECT item_id, order_due_date AS due_date, count(work_order_id) AS work_orders,
             count(finish) AS finished_work_orders, IF(bool_and(finish IS NOT NULL), max(finish), NULL) AS finished_on
      FROM order_lines LEFT JOIN served USING (item_id) GROUP BY 1, 2)
