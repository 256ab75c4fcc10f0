WITH extracted AS (
    FROM (SELECT @strip(bom_component_id) AS node_key, nullif(bom_id, '') AS bom_id,
                 nullif(child_part_id, '') AS child_part_id, component_no, quantity, uom,
                 nullif(effective_to, '') AS effective_to
          FROM {extract_bom_components})
    WHERE node_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY node_key
                               ORDER BY bom_id, child_part_id, component_no, quantity, uom, effective_to) = 1
)
SELECT node_key AS bom_component_id, bom_id, child_part_id,
       IF(given['sequence'] IS NULL, component_no, @integer(given['sequence'])) AS seq,
       IF(given['quantity'] IS NULL, quantity::DOUBLE, @number(given['quantity'])) AS quantity,
       coalesce(given['uom'], uom) AS uom, given['effectiveFrom'] AS effective_from,
       coalesce(given['effectiveTo'], effective_to) AS effective_to
FROM extracted FULL JOIN (FROM file_nodes WHERE node_label = 'BOMComponent') USING (node_key)
