SELECT routing.src_id AS part_id, routing.dst_id AS routing_id, segment.dst_id AS segment_id,
       coalesce(segment.seq, sequence) AS seq, process.dst_id AS process_id, box.dst_id AS data_box_id,
       @number(given['cycleTime']) AS cycle_time, @number(given['WaitingTime']) AS waiting_time,
       @number(given['changeOverTime']) AS change_over_time
FROM edges routing
JOIN edges segment ON segment.rel_type = 'HAS_ORDERED_SEGMENT' AND segment.src_id = routing.dst_id
LEFT JOIN segments ON segments.segment_id = segment.dst_id
LEFT JOIN edges process ON process.rel_type = 'REALIZES' AND process.src_id = segment.dst_id
LEFT JOIN edges box ON box.rel_type = 'HAS_PROCESS_DATA_BOX' AND box.src_id = process.dst_id
LEFT JOIN file_nodes ON node_label = 'ProcessDataBox' AND node_key = box.dst_id
WHERE routing.rel_type = 'HAS_PRODUCTION_ROUTING' AND routing.dst_id IN (
    SELECT node_key FROM file_nodes WHERE node_label = 'ProductionRouting' AND given['isCurrentRouting'] = 'Y')
