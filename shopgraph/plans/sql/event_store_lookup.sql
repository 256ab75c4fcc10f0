SELECT event_id, occurred_at, occurred_at::DATE AS event_day, thread_id
FROM first_rows WHERE event_type = 'OperationCheckOut' AND event_day BETWEEN '2025-10-01' AND '2025-10-31'
