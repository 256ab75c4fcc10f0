WITH extracted AS (
    SELECT *, @strip(part_id) AS node_key FROM {extract_parts} WHERE node_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY node_key ORDER BY part_name, part_type, part_spec, uom) = 1
)
SELECT node_key AS part_id, coalesce(given['name'], part_name) AS name, part_type, part_spec,
       coalesce(given['uom'], uom) AS uom,
       CASE WHEN given IS NULL THEN 'extract' WHEN extracted.part_id IS NULL THEN 'file' ELSE 'both' END AS origin
FROM extracted FULL JOIN (FROM file_nodes WHERE node_label = 'Part') USING (node_key)
