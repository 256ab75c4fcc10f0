WITH RECURSIVE tree AS (
    SELECT bom_uuid, bom_uuid AS root_uuid, 0 AS depth, part_id, 1::DOUBLE AS total_quantity
    FROM positions WHERE parent_uuid IS NULL
    UNION ALL
    SELECT below.bom_uuid, root_uuid, depth + 1, below.part_id, total_quantity * per_parent
    FROM tree JOIN positions below ON below.parent_uuid = tree.bom_uuid
)
SELECT *, NOT EXISTS (FROM positions WHERE parent_uuid = tree.bom_uuid) AS is_leaf FROM tree
