WITH fields AS (
    FROM timed_rows UNPIVOT INCLUDE NULLS (
        text FOR field IN (event_id, event_type, occurred_at, thread_id, work_order_id, product_segment_id,
                           agent_id, doc_id))
)
SELECT row_no, field,
       CASE WHEN @strip(text) IS NULL
            THEN IF(field IN ('event_id', 'event_type', 'occurred_at', 'thread_id'), 'missing', NULL)
            WHEN field = 'occurred_at' THEN IF(instant IS NULL, 'bad_time', NULL)
            WHEN field <> 'event_type' AND @strip(text) <> text THEN 'padded' END AS problem
FROM fields WHERE problem IS NOT NULL
