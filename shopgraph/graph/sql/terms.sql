-- The terms in which the jobs' results are defined.
WITH RECURSIVE

-- The planning database

live AS (
    SELECT *, CASE WHEN coalesce(actual_start_time = '0000-00-00 00:00:00', true) THEN 'released'
                   WHEN coalesce(actual_end_time = '0000-00-00 00:00:00', true) THEN 'in_progress'
                   ELSE 'completed' END AS status,
           @strip(work_order_no) AS work_order_id, @strip(order_oid) AS item_id
    FROM kanban_produceinstruction WHERE schedule_type = 2 AND is_mark_as_delete = 'N'
),
planned_work_orders AS (
    SELECT * FROM live WHERE work_order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY order_oid, status, request_quantity) = 1
),
order_lines AS (
    SELECT *, @strip(oid) AS item_id FROM salesorder WHERE item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id
                               ORDER BY order_due_date, order_qty, order_no, product_no, seq_no) = 1
),
positions AS (
    SELECT bom_uuid, parent_uuid, @strip(part_no) AS part_id, @number(quantity) AS per_parent
    FROM bom WHERE bom_uuid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bom_uuid ORDER BY parent_uuid, part_no, quantity) = 1
),
usages AS (
    SELECT DISTINCT @strip(above.part_no) AS parent, @strip(below.part_no) AS child
    FROM bom above JOIN bom below ON below.parent_uuid = above.bom_uuid
    WHERE parent IS NOT NULL AND child IS NOT NULL
),

-- The designed process

declared AS (SELECT DISTINCT @strip(event_type) AS name FROM event_types WHERE name IS NOT NULL),
rules AS (
    SELECT * EXCLUDE (row_no),
           nullif(regexp_extract(@strip(guard), '^(\w+)=(\w+)\z', 1), '') AS guard_key,
           nullif(regexp_extract(@strip(guard), '^(\w+)=(\w+)\z', 2), '') AS guard_value
    FROM (SELECT row_no, @strip(from_type) AS from_type, @strip(to_type) AS to_type, coalesce(guard, '') AS guard,
                 coalesce(guard_zh, '') AS guard_zh, coalesce(notes, '') AS notes
          FROM trigger_rules)
    WHERE from_type IN (FROM declared) AND to_type IN (FROM declared)
    QUALIFY row_number() OVER (PARTITION BY from_type, to_type ORDER BY row_no DESC) = 1
),

-- Events

timed_rows AS (
    SELECT *, try_cast(parts.day || ' ' || parts.minute || coalesce(nullif(parts.second[:10], ''), ':00') AS TIMESTAMP)
              - to_minutes(coalesce(try_cast(parts.zone[:3] AS INT) * 60
                                    + try_cast(parts.zone[1] || parts.zone[5:] AS INT), 0)) AS instant
    FROM (SELECT *, regexp_extract(
                        @strip(occurred_at),
                        '^(\d{4}-\d\d-\d\d)T((?:[01]\d|2[0-3]):[0-5]\d)(:[0-5]\d(?:\.\d+)?)?'
                            || '(?:Z|([+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)))?\z',
                        ['day', 'minute', 'second', 'zone']) AS parts
          FROM shop_events)
),
accepted AS MATERIALIZED (
    FROM (SELECT row_no, load_no, @strip(event_id) AS event_id, @strip(event_type) AS event_type,
                 instant AS occurred_at, @strip(thread_id) AS thread_id, @strip(work_order_id) AS work_order_id,
                 @strip(product_segment_id) AS segment_id, @strip(agent_id) AS agent_id,
                 @strip(agent_role) AS agent_role, @strip(source_system) AS system_name, @strip(doc_id) AS doc_id, attrs
          FROM timed_rows)
    WHERE event_id IS NOT NULL AND event_type IS NOT NULL AND occurred_at IS NOT NULL AND thread_id IS NOT NULL
),
first_rows AS (FROM accepted QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY row_no) = 1),
happenings AS (SELECT event_id, event_type, occurred_at FROM first_rows),
mentions AS (
    FROM (SELECT event_id, load_no, unnest([
              {rel_type: 'IN_THREAD', label: 'Thread', target_id: thread_id},
              {rel_type: 'RELATES_TO', label: 'WorkOrder', target_id: work_order_id},
              {rel_type: 'AT_SEGMENT', label: 'ProductSegment', target_id: segment_id},
              {rel_type: 'PERFORMED_BY', label: 'Agent', target_id: agent_id},
              {rel_type: 'RECORDED_IN', label: 'System', target_id: system_name},
              {rel_type: 'PRODUCES', label: 'OutsourcedGoodsReceipt',
               target_id: IF(event_type = 'GenerateOutsourcedGoodsReceipt', doc_id, NULL)},
              {rel_type: 'USES', label: 'OutsourcedGoodsReceipt',
               target_id: IF(event_type = 'ReceiveOutsourcedToWarehouse', doc_id, NULL)}], recursive := true)
          FROM accepted)
    WHERE target_id IS NOT NULL
),
belongs AS (SELECT DISTINCT * EXCLUDE (load_no) FROM mentions JOIN happenings USING (event_id)),
thread_order AS (
    SELECT target_id AS thread_id, row_number() OVER along AS event_no, event_id, event_type, occurred_at,
           lead(event_id) OVER along AS next_id, lead(event_type) OVER along AS next_type,
           lead(occurred_at) OVER along AS next_at
    FROM belongs WHERE rel_type = 'IN_THREAD'
    WINDOW along AS (PARTITION BY target_id ORDER BY occurred_at, event_id)
),
thread_links AS (
    SELECT thread_id, event_id AS src_event_id, next_id AS dst_event_id, event_type AS from_type, next_type AS to_type,
           next_at AS to_at, date_diff('microsecond', occurred_at, next_at) / 1e6 AS seconds,
           IF(rules.from_type IS NULL, 'unspecified', 'triggers') AS cause
    FROM thread_order LEFT JOIN rules ON rules.from_type = event_type AND rules.to_type = next_type
    WHERE next_id IS NOT NULL
),
links AS (SELECT DISTINCT * EXCLUDE (thread_id) FROM thread_links),
attr_objects AS (
    SELECT *, CASE WHEN json_valid(attrs) THEN CASE WHEN json_type(attrs) = 'OBJECT' THEN attrs END END AS object
    FROM accepted
),
attr_members AS (
    SELECT row_no, event_id, event_type, member.id AS place, member.key AS attr_key, member.value ->> '$' AS attr_value
    FROM attr_objects, json_each(object) member
),
attributes AS (
    SELECT event_id, attr_key, attr_value FROM attr_members
    QUALIFY row_number() OVER (PARTITION BY event_id, attr_key ORDER BY row_no DESC, place DESC) = 1
        AND attr_value IS NOT NULL
),

-- Nodes. In a property, a/b lists headers, and a suffix gives the type: # number, ## integer, % date, %% time.

labels (node_label, key_headers, properties) AS (VALUES
    ('Part', 'partId/partNo', 'name/partName uom'),
    ('BOM', 'bomId', 'version siteId note'),
    ('BOMComponent', 'bomComponentId/componentId',
     'quantity# uom effectiveFrom/bomEffectiveFrom effectiveTo/bomEffectiveTo sequence##'),
    ('SalesOrder', 'salesOrderId/orderNo', 'orderDate% customerCode'),
    ('SalesOrderItem', 'salesOrderItemId/orderItemId/itemId', 'lineNo## partId/partNo qtyOrdered# dueDate%'),
    ('WorkOrder', 'workOrderId/workOrderNo/woId', 'status partId/partNo qtyPlanned# startDate% dueDate%'),
    ('Process', 'processId', 'name'),
    ('WorkCenter', 'workCenterId', 'name department'),
    ('ProductSegment', 'segmentId/productSegmentId', 'sequence## name/segmentName'),
    ('System', 'name/systemName', 'systemId type version note'),
    ('OutsourcedGoodsReceipt', 'ogrId/docId/outsourcedGoodsReceiptId', 'receiptNo vendorId status receiptDate%'),
    ('ProductionRouting', 'productionRoutingId/routingId',
     'version/routingVersion siteId isCurrentRouting routingEffectiveFrom routingEffectiveTo'),
    ('ProductionKanban', 'productionKanbanId/kanbanId', 'isControl isTaktPoint isMarkAsDelete '
     || 'expectStartDatetime%% expectEndDatetime%% quantityPlanned# quantityCompleted#'),
    ('ProductionReport', 'productionReportId/reportId',
     'qty/quantityCompleted# quantityScrapped# actualStartTime%% actualEndTime%%'),
    ('Operator', 'operatorId/agentId', 'name employeeNo'),
    ('WarehouseClerk', 'warehouseClerkId/agentId', 'name employeeNo warehouseId'),
    ('Subcontractor', 'subcontractorId/agentId', 'name vendorCode contactName phone'),
    ('OperationsSchedule', 'operationsScheduleId', 'createdAt%% scheduleStatus productionPlannerId'),
    ('ActualDataBox', 'actualDataBoxId', 'cycleTime# modifiedAt%% createdAt%%'),
    ('ProcessDataBox', 'processDataBoxId', 'cycleTime# WaitingTime# changeOverTime#')
),
label_headers AS (
    SELECT node_label, IF(is_key, 'key', headers[1]) AS property, regexp_extract(entry, '[#%]*\z') AS kind,
           unnest(headers) AS header, generate_subscripts(headers, 1) AS preference
    FROM (SELECT *, string_split(rtrim(entry, '#%'), '/') AS headers
          FROM (SELECT node_label, unnest(string_split(properties, ' ')) AS entry, false AS is_key FROM labels
                UNION ALL SELECT node_label, key_headers || '/id', true FROM labels))
),
node_cells AS (
    SELECT row_no, node_label, unnest(map_keys(cells)) AS header, unnest(map_values(cells)) AS cell FROM node_rows
),
given_cells AS MATERIALIZED (
    SELECT row_no, property, kind, arg_min(cell, preference) AS cell
    FROM node_cells JOIN label_headers USING (node_label, header) WHERE cell <> '' GROUP BY ALL
),
good_node_rows AS MATERIALIZED (
    SELECT row_no, load_no, node_label, @strip(cell) AS node_key
    FROM node_rows JOIN given_cells USING (row_no)
    WHERE property = 'key' AND node_key IS NOT NULL AND row_no NOT IN (
        SELECT row_no FROM given_cells
        WHERE (kind = '%' AND @date(cell) IS NULL) OR (kind = '%%' AND @time(cell) IS NULL))
),
last_cells AS (
    SELECT node_label, node_key, property, kind, arg_max(cell, row_no) AS cell
    FROM good_node_rows JOIN given_cells USING (row_no) GROUP BY ALL
),
file_nodes AS (
    SELECT node_label, node_key, map_from_entries(list((property, cell))) AS given FROM last_cells GROUP BY ALL
),
node_offers (node_label, node_key, load_no) AS (
    SELECT * FROM (
        SELECT node_label, node_key, load_no FROM good_node_rows
        UNION ALL SELECT label, target_id, load_no FROM mentions
        UNION ALL SELECT 'Part', part_no, NULL FROM material
        UNION ALL SELECT 'BOM', bom_uuid, NULL FROM bom WHERE bom_uuid IN (SELECT parent_uuid FROM bom)
        UNION ALL SELECT 'BOMComponent', bom_uuid, NULL FROM bom WHERE parent_uuid IS NOT NULL AND part_no IS NOT NULL
        UNION ALL SELECT 'SalesOrder', order_no, NULL FROM salesorder
        UNION ALL SELECT 'SalesOrderItem', oid, NULL FROM salesorder
        UNION ALL SELECT 'WorkOrder', work_order_no, NULL FROM live
        UNION ALL SELECT 'Process', process_id, NULL FROM mfg_process
        UNION ALL SELECT 'WorkCenter', work_center_id, NULL FROM workcenter)
),
-- "since" is the first delivery that holds the node or edge, or far below any for what the database supplies.
nodes AS MATERIALIZED (
    FROM (SELECT node_label, @strip(node_key) AS node_key, min(coalesce(load_no, -2147483648)) AS since
          FROM node_offers GROUP BY 1, 2)
    LEFT JOIN file_nodes USING (node_label, node_key)
    WHERE node_key IS NOT NULL
),
reports AS (
    SELECT node_key AS report_id, @number(given['qty']) AS qty, @number(given['quantityScrapped']) AS scrapped,
           @time(given['actualStartTime']) AS started, @time(given['actualEndTime']) AS ended,
           coalesce(ended, started) AS report_time, IF(ended > started, epoch(ended - started), NULL) AS seconds
    FROM file_nodes WHERE node_label = 'ProductionReport'
),
steps AS (
    SELECT node_key AS step_id, given['isMarkAsDelete'] IS DISTINCT FROM 'Y' AS is_planned,
           @time(given['expectStartDatetime']) AS planned_start, @time(given['expectEndDatetime']) AS planned_end
    FROM file_nodes WHERE node_label = 'ProductionKanban'
),
segments AS (
    SELECT node_key AS segment_id, @integer(given['sequence']) AS sequence
    FROM file_nodes WHERE node_label = 'ProductSegment'
),

-- Edges

relations (src_label, rel_type, dst_label, from_files) AS (VALUES
    ('SalesOrder', 'HAS_ITEM', 'SalesOrderItem', false),
    ('SalesOrderItem', 'REQUIRED_PART', 'Part', false),
    ('SalesOrderItem', 'CREATES_WORK_ORDER', 'WorkOrder', false),
    ('Part', 'HAS_BOM', 'BOM', false),
    ('BOM', 'INCLUDES_COMPONENT', 'BOMComponent', false),
    ('BOMComponent', 'CONSUMES_CHILD_PART', 'Part', false),
    ('Part', 'HAS_PRODUCTION_ROUTING', 'ProductionRouting', true),
    ('ProductionRouting', 'HAS_ORDERED_SEGMENT', 'ProductSegment', true),
    ('ProductSegment', 'REALIZES', 'Process', true),
    ('ProductSegment', 'HAS_ACTUAL_DATA_BOX', 'ActualDataBox', true),
    ('Process', 'HAS_PROCESS_DATA_BOX', 'ProcessDataBox', true),
    ('OperationsSchedule', 'HAS_PRODUCTION_KANBAN', 'ProductionKanban', true),
    ('ProductionKanban', 'BELONGS_TO_WORK_ORDER', 'WorkOrder', true),
    ('ProductionKanban', 'EXECUTES_PRODUCT_SEGMENT', 'ProductSegment', true),
    ('ProductionKanban', 'SCHEDULED_AT_WORK_CENTER', 'WorkCenter', true),
    ('ProductionReport', 'FOR_PRODUCT_SEGMENT', 'ProductSegment', true),
    ('ProductionReport', 'PERFORMED_BY', 'Operator', true),
    ('ProductionReport', 'RELATES_TO', 'ProductionKanban', true)
),
edge_offers AS (
    SELECT *, row_no IS NOT NULL AS from_files FROM (
        FROM edge_rows
        UNION ALL BY NAME (
            SELECT 'HAS_ITEM' AS rel_type, order_no AS src_id, oid AS dst_id FROM salesorder
            UNION ALL SELECT 'REQUIRED_PART', oid, product_no FROM salesorder
            UNION ALL SELECT 'CREATES_WORK_ORDER', order_oid, work_order_no FROM live
            UNION ALL SELECT 'HAS_BOM', part_no, bom_uuid FROM bom WHERE bom_uuid IN (SELECT parent_uuid FROM bom)
            UNION ALL SELECT 'INCLUDES_COMPONENT', parent_uuid, bom_uuid FROM bom
            UNION ALL SELECT 'CONSUMES_CHILD_PART', bom_uuid, part_no FROM bom))
),
edges AS MATERIALIZED (
    SELECT rel_type, source.node_key AS src_id, target.node_key AS dst_id,
           IF(rel_type = 'HAS_ORDERED_SEGMENT', first(@integer(seq) ORDER BY row_no), NULL) AS seq,
           min(greatest(load_no, source.since, target.since)) AS since
    FROM edge_offers JOIN relations USING (rel_type, from_files)
    JOIN nodes source ON source.node_label = src_label AND source.node_key = @strip(edge_offers.src_id)
    JOIN nodes target ON target.node_label = dst_label AND target.node_key = @strip(edge_offers.dst_id)
    GROUP BY 1, 2, 3
),
step_reports AS (
    SELECT dst_id AS step_id, reports.* FROM edges JOIN reports ON src_id = report_id WHERE rel_type = 'RELATES_TO'
),
step_centers AS (
    SELECT dst_id AS work_center_id, steps.* FROM edges JOIN steps ON src_id = step_id
    WHERE rel_type = 'SCHEDULED_AT_WORK_CENTER'
),
bookings AS (FROM step_centers WHERE is_planned AND planned_start < planned_end)
