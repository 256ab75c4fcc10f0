SELECT bom_uuid AS bom_id, trim(part_no, ' ') AS for_part_id FROM bom WHERE bom_uuid IN (SELECT parent_uuid FROM bom)
UNION
SELECT NULL, NULL FROM bom below ANTI JOIN bom above ON above.bom_uuid = below.parent_uuid
WHERE parent_uuid IS NOT NULL
