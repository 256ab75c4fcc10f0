SELECT event_id, event_type, occurred_at, thread_id,
       (SELECT count(*) FROM belongs WHERE belongs.event_id = first_rows.event_id) AS edge_count,
       (SELECT count(*) FROM attributes WHERE attributes.event_id = first_rows.event_id) AS attr_count,
       attr_value AS report_qty
FROM first_rows LEFT JOIN (FROM attributes WHERE attr_key = 'reportQty') USING (event_id)
