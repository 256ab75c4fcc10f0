WITH names (table_name) AS (
    SELECT node_label FROM labels
    UNION ALL SELECT concat_ws('-', src_label, rel_type, dst_label) FROM relations
    UNION ALL SELECT unnest([
        'EventType', 'Event', 'Thread', 'Agent', 'EventType-TRIGGERS-EventType', 'Event-NEXT-Event',
        'Event-IN_THREAD-Thread', 'Event-RELATES_TO-WorkOrder', 'Event-AT_SEGMENT-ProductSegment',
        'Event-PERFORMED_BY-Agent', 'Event-RECORDED_IN-System', 'Event-PRODUCES-OutsourcedGoodsReceipt',
        'Event-USES-OutsourcedGoodsReceipt'])
), stored (table_name) AS (
    SELECT node_label FROM nodes
    UNION ALL SELECT concat_ws('-', src_label, rel_type, dst_label) FROM edges JOIN relations USING (rel_type)
    UNION ALL SELECT concat_ws('-', 'Event', rel_type, label) FROM belongs
    UNION ALL SELECT 'EventType' FROM declared
    UNION ALL SELECT 'Event' FROM happenings
    UNION ALL SELECT 'EventType-TRIGGERS-EventType' FROM rules
    UNION ALL SELECT 'Event-NEXT-Event' FROM links
)
SELECT names.table_name, count(stored.table_name) AS row_count
FROM names LEFT JOIN stored ON names.table_name = stored.table_name GROUP BY 1
