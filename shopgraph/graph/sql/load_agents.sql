SELECT agent_id, first(agent_role ORDER BY row_no) AS agent_role, min(row_no) AS first_row_no,
       count(DISTINCT event_id) AS event_count
FROM accepted WHERE agent_id IS NOT NULL GROUP BY 1
