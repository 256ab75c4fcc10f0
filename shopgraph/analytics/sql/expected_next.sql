SELECT DISTINCT thread_id, event_type AS current_type, expected_next, links.to_type AS actual_next
FROM thread_order
JOIN (SELECT from_type AS event_type, list(to_type ORDER BY to_type) AS expected_next FROM rules GROUP BY 1)
    USING (event_type)
LEFT JOIN links ON src_event_id = event_id
WHERE next_id IS NULL
