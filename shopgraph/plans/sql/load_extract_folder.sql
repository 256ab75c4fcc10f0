WITH node_records AS (
    SELECT file_name, @strip(id) AS node_key
    FROM (SELECT 'SalesOrder' AS file_name, sales_order_id AS id FROM {extract_sales_orders}
          UNION ALL SELECT 'SalesOrderItem', sales_order_item_id FROM {extract_sales_order_items}
          UNION ALL SELECT 'WorkOrder', work_order_id FROM {extract_work_orders}
          UNION ALL SELECT 'Part', part_id FROM {extract_parts}
          UNION ALL SELECT 'BOM', bom_id FROM {extract_boms}
          UNION ALL SELECT 'BOMComponent', bom_component_id FROM {extract_bom_components}
          UNION ALL SELECT 'Process', process_id FROM mfg_process
          UNION ALL SELECT 'WorkCenter', work_center_id FROM workcenter)
), loaded AS (
    SELECT DISTINCT * FROM node_records
), records (file_name, stored_as) AS (
    SELECT file_name, IF(node_key IS NULL, NULL, [node_key]) FROM node_records
    UNION ALL
    SELECT rel_type, IF(source.node_key IS NULL OR target.node_key IS NULL, NULL, [source.node_key, target.node_key])
    FROM (FROM {extract_bom_edges} UNION ALL FROM {extract_order_edges}) JOIN relations USING (rel_type)
    LEFT JOIN loaded source ON source.file_name = src_label AND source.node_key = @strip(src_id)
    LEFT JOIN loaded target ON target.file_name = dst_label AND target.node_key = @strip(dst_id)
), names (name) AS (
    SELECT rel_type FROM relations WHERE NOT from_files
    UNION ALL SELECT unnest(['SalesOrder', 'SalesOrderItem', 'WorkOrder', 'Part', 'BOM', 'BOMComponent', 'Process',
                             'WorkCenter'])
)
SELECT name AS file_name, count(records.file_name) AS rows_read, rows_read - count(stored_as) AS rows_dropped,
       count(DISTINCT stored_as) AS rows_stored
FROM names LEFT JOIN records ON records.file_name = name GROUP BY 1
