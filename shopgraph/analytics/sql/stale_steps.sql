SELECT step_id,
       (SELECT min(dst_id) FROM edges WHERE rel_type = 'BELONGS_TO_WORK_ORDER' AND src_id = step_id) AS work_order_no,
       (SELECT min(sequence) FROM edges JOIN segments ON segment_id = dst_id
        WHERE rel_type = 'EXECUTES_PRODUCT_SEGMENT' AND src_id = step_id) AS seq,
       count(*) OVER () AS stale_total
FROM steps WHERE step_id NOT IN (SELECT step_id FROM step_reports WHERE report_time >= '2025-12-25')
ORDER BY step_id LIMIT 50
