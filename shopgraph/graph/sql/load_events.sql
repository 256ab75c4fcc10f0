SELECT event_id, event_type, occurred_at, thread_id, accepted_rows
FROM first_rows JOIN (SELECT event_id, count(*) AS accepted_rows FROM accepted GROUP BY 1) USING (event_id)
