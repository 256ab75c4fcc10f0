WITH parsed AS (
    SELECT file_name, line_no, text,
           list_transform(regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                          lambda cell: nullif(IF(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell), '')) AS cells
    FROM (SELECT *, IF(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS text FROM event_csv_lines)
    WHERE regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)+')
)
SELECT file_name, line_no,
       cells[list_position(names, 'eventId')] AS event_id, cells[list_position(names, 'eventType')] AS event_type,
       cells[list_position(names, 'occurredAt')] AS occurred_at, cells[list_position(names, 'threadId')] AS thread_id,
       cells[list_position(names, 'salesOrderId')] AS sales_order_id,
       cells[list_position(names, 'workOrderId')] AS work_order_id,
       cells[list_position(names, 'productSegmentId')] AS product_segment_id,
       cells[list_position(names, 'agentId')] AS agent_id, cells[list_position(names, 'agentRole')] AS agent_role,
       cells[list_position(names, 'sourceSystem')] AS source_system, cells[list_position(names, 'docId')] AS doc_id,
       cells[list_position(names, 'attrs')] AS attrs
FROM parsed JOIN (SELECT file_name, cells AS names FROM parsed WHERE line_no = 1) USING (file_name)
WHERE line_no > 1 AND text <> ''
