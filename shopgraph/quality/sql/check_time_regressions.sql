SELECT row_no, thread_id, event_id, occurred_at, lag(row_no) OVER arrival AS previous_row_no,
       lag(occurred_at) OVER arrival AS previous_occurred_at
FROM accepted WINDOW arrival AS (PARTITION BY thread_id ORDER BY row_no)
QUALIFY occurred_at < previous_occurred_at
