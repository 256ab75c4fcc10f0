WITH by_reports AS (
    SELECT work_order_id, segment_id, count(*) AS reports, sum(qty) AS in_reports
    FROM (SELECT DISTINCT work_order.dst_id AS work_order_id, segment.dst_id AS segment_id, report_id, qty
          FROM step_reports
          JOIN edges work_order ON work_order.rel_type = 'BELONGS_TO_WORK_ORDER' AND work_order.src_id = step_id
          JOIN edges segment ON segment.rel_type = 'FOR_PRODUCT_SEGMENT' AND segment.src_id = report_id)
    GROUP BY 1, 2
), by_events AS (
    SELECT work_order.target_id AS work_order_id, segment.target_id AS segment_id, count(*) AS check_outs,
           sum(@number(attr_value)) AS on_events
    FROM belongs work_order JOIN belongs segment USING (event_id)
    LEFT JOIN (FROM attributes WHERE attr_key = 'reportQty') USING (event_id)
    WHERE work_order.rel_type = 'RELATES_TO' AND segment.rel_type = 'AT_SEGMENT'
      AND work_order.event_type = 'OperationCheckOut'
    GROUP BY 1, 2
)
SELECT work_order_id, segment_id, coalesce(reports, 0) AS report_count, coalesce(check_outs, 0) AS event_count,
       coalesce(in_reports, 0) AS report_qty, coalesce(on_events, 0) AS event_qty,
       report_count > 0 AND event_count > 0 AND abs(report_qty - event_qty) < 0.001 AS agrees
FROM by_reports FULL JOIN by_events USING (work_order_id, segment_id)
