SELECT thread_id, event_no AS event_count, event_id AS last_event_id, event_type AS last_type, occurred_at AS last_at,
       coalesce((SELECT list(to_type ORDER BY to_type) FROM rules WHERE from_type = event_type), []) AS expected_next
FROM thread_order WHERE next_id IS NULL
