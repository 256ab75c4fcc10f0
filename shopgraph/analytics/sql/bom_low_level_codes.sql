WITH RECURSIVE contained AS MATERIALIZED (
    FROM {bom_where_used}
), cyclic AS (
    SELECT DISTINCT part_id FROM contained
    WHERE used_in_part_id IN (SELECT part_id FROM contained WHERE part_id = used_in_part_id)
), levels (part_id, level) AS (
    SELECT parent, 0 FROM usages WHERE parent NOT IN (SELECT child FROM usages)
    UNION
    SELECT child, level + 1 FROM levels JOIN usages ON parent = part_id WHERE child NOT IN (FROM cyclic)
)
SELECT part_id, max(level) AS low_level_code, false AS is_cyclic FROM levels GROUP BY 1
UNION ALL SELECT part_id, NULL, true FROM cyclic
