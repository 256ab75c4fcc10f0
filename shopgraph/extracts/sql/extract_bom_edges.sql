FROM (SELECT 'HAS_BOM' AS rel_type, trim(part_no, ' ') AS src_id, bom_uuid AS dst_id
      FROM bom WHERE bom_uuid IN (SELECT parent_uuid FROM bom)
      UNION SELECT 'INCLUDES_COMPONENT', parent_uuid, bom_uuid FROM bom
      UNION SELECT 'CONSUMES_CHILD_PART', bom_uuid, trim(part_no, ' ') FROM bom)
WHERE src_id IS NOT NULL AND dst_id IS NOT NULL
