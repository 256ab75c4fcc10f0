SELECT thread_id, earlier.event_id, event_type, occurred_at, to_type AS expected_type
FROM thread_order earlier JOIN rules ON from_type = event_type
LEFT JOIN attributes ON attributes.event_id = earlier.event_id AND attr_key = guard_key
WHERE (@strip(guard) IS NULL OR attr_value = guard_value) AND NOT EXISTS (
    FROM thread_order later
    WHERE later.thread_id = earlier.thread_id AND later.event_type = to_type AND later.event_no > earlier.event_no)
