WITH completed AS (
    SELECT DISTINCT target_id AS work_order_id FROM belongs
    WHERE rel_type = 'RELATES_TO' AND event_type = 'CompleteWorkOrder'
), worked AS (
    SELECT orders.target_id AS work_order_id, list(DISTINCT places.target_id) AS done
    FROM belongs orders JOIN belongs places USING (event_id)
    WHERE orders.rel_type = 'RELATES_TO' AND places.rel_type = 'AT_SEGMENT' AND orders.event_type = 'OperationCheckOut'
    GROUP BY 1
), planned AS (
    SELECT src_id AS routing_id, list(dst_id) AS due FROM edges WHERE rel_type = 'HAS_ORDERED_SEGMENT' GROUP BY 1
), candidates AS (
    SELECT DISTINCT creates.dst_id AS work_order_id, routed.dst_id AS routing_id
    FROM edges creates
    JOIN edges requires ON requires.src_id = creates.src_id AND requires.rel_type = 'REQUIRED_PART'
    JOIN edges routed ON routed.src_id = requires.dst_id AND routed.rel_type = 'HAS_PRODUCTION_ROUTING'
    JOIN file_nodes ON node_label = 'ProductionRouting' AND node_key = routed.dst_id
    WHERE creates.rel_type = 'CREATES_WORK_ORDER' AND given['isCurrentRouting'] = 'Y'
), compared AS (
    SELECT work_order_id, routing_id, coalesce(done, []) AS done, coalesce(due, []) AS due
    FROM completed LEFT JOIN worked USING (work_order_id) LEFT JOIN candidates USING (work_order_id)
    LEFT JOIN planned USING (routing_id)
)
SELECT work_order_id, len(done) AS worked_count, routing_id,
       IF(routing_id IS NULL, NULL, list_sort(list_filter(due, lambda it: NOT list_contains(done, it)))) AS skipped,
       IF(routing_id IS NULL, NULL, list_sort(list_filter(done, lambda it: NOT list_contains(due, it)))) AS off_routing
FROM compared
QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY len(list_intersect(done, due)) DESC, routing_id) = 1
