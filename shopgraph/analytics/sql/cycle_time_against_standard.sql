WITH observed AS (
    SELECT dst_id AS segment_id, count(*) AS report_count, sum(seconds) / sum(qty) AS observed_seconds
    FROM reports JOIN edges ON rel_type = 'FOR_PRODUCT_SEGMENT' AND src_id = report_id
    WHERE qty > 0 AND ended > started GROUP BY 1
), boxes AS (
    SELECT rel_type, src_id, node_key, @number(given['cycleTime']) AS seconds, @time(given['modifiedAt']) AS modified
    FROM edges JOIN relations USING (rel_type) JOIN file_nodes ON node_label = dst_label AND node_key = dst_id
), recorded AS (
    SELECT src_id AS segment_id, first(seconds ORDER BY modified DESC NULLS LAST, node_key) AS recorded_seconds
    FROM boxes WHERE rel_type = 'HAS_ACTUAL_DATA_BOX' GROUP BY 1
), standard AS (
    SELECT edges.src_id AS segment_id, min(seconds) AS standard_seconds FROM edges JOIN boxes ON boxes.src_id = dst_id
    WHERE edges.rel_type = 'REALIZES' AND boxes.rel_type = 'HAS_PROCESS_DATA_BOX' GROUP BY 1
)
SELECT *, IF(standard_seconds > 0, observed_seconds / standard_seconds, NULL) AS ratio
FROM observed LEFT JOIN recorded USING (segment_id) LEFT JOIN standard USING (segment_id)
