SELECT thread_id, event_no, event_id, event_type, occurred_at FROM thread_order
