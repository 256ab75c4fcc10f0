WITH RECURSIVE chains (part_id, used_in_part_id, min_depth) USING KEY (part_id, used_in_part_id) AS (
    SELECT child, parent, 1 FROM usages
    UNION ALL
    SELECT DISTINCT chains.part_id, parent, chains.min_depth + 1
    FROM chains JOIN usages ON child = chains.used_in_part_id
    ANTI JOIN recurring.chains shorter ON shorter.part_id = chains.part_id AND shorter.used_in_part_id = parent
)
SELECT *, used_in_part_id NOT IN (SELECT child FROM usages) AS is_top FROM chains
