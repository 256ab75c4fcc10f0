WITH visits AS (
    SELECT work_order.target_id AS work_order_id, segment.target_id AS segment_id,
           min(segment.occurred_at) AS reached_at, max(segment.occurred_at) AS left_at
    FROM belongs work_order JOIN belongs segment USING (event_id)
    WHERE work_order.rel_type = 'RELATES_TO' AND segment.rel_type = 'AT_SEGMENT' GROUP BY 1, 2
), waits AS (
    SELECT segment_id, date_diff('microsecond', lag(left_at) OVER route, reached_at) / 3.6e9 AS hours
    FROM visits WINDOW route AS (PARTITION BY work_order_id ORDER BY reached_at, segment_id)
)
SELECT segment_id, count(*) AS handovers, count(*) FILTER (hours < 0) AS overlapped,
       avg(hours) FILTER (hours >= 0) AS mean_wait_hours, max(hours) FILTER (hours >= 0) AS max_wait_hours
FROM waits WHERE hours IS NOT NULL GROUP BY 1
