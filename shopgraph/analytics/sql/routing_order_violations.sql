WITH starts AS (
    SELECT work_order.target_id AS work_order_id, segment_id, sequence AS seq, min(work_order.occurred_at) AS started_at
    FROM belongs work_order JOIN belongs segment USING (event_id) JOIN segments ON segment_id = segment.target_id
    WHERE work_order.rel_type = 'RELATES_TO' AND segment.rel_type = 'AT_SEGMENT'
      AND work_order.event_type = 'OperationCheckIn'
    GROUP BY ALL
)
SELECT later.*, max(earlier.seq) AS highest_earlier_seq
FROM starts later JOIN starts earlier USING (work_order_id)
WHERE earlier.started_at < later.started_at AND earlier.seq > later.seq GROUP BY ALL
