SELECT node_key AS bom_component_id,
       node_key NOT IN (SELECT dst_id FROM edges WHERE rel_type = 'INCLUDES_COMPONENT') AS missing_bom,
       node_key NOT IN (SELECT src_id FROM edges WHERE rel_type = 'CONSUMES_CHILD_PART') AS missing_part
FROM nodes WHERE node_label = 'BOMComponent' AND (missing_bom OR missing_part)
