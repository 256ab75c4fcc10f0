SELECT item.src_id AS order_no, work_order.dst_id AS work_order_no, coalesce(sum(qty), 0) AS reported_qty
FROM edges item
JOIN edges work_order ON work_order.rel_type = 'CREATES_WORK_ORDER' AND work_order.src_id = item.dst_id
JOIN edges step ON step.rel_type = 'BELONGS_TO_WORK_ORDER' AND step.dst_id = work_order.dst_id
LEFT JOIN step_reports ON step_id = step.src_id
WHERE item.rel_type = 'HAS_ITEM' GROUP BY 1, 2
