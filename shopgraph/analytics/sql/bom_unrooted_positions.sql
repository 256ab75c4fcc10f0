WITH RECURSIVE way (origin, reached, onward) AS (
    SELECT bom_uuid, bom_uuid, parent_uuid FROM positions
    UNION
    SELECT origin, bom_uuid, parent_uuid FROM way JOIN positions ON bom_uuid = onward
), ends AS (
    SELECT origin, bool_or(onward = origin) AS comes_back,
           min(reached) FILTER (onward NOT IN (SELECT bom_uuid FROM positions)) AS orphan,
           min(reached) FILTER (reached IN (SELECT origin FROM way WHERE onward = origin)) AS cycle_start
    FROM way GROUP BY 1 HAVING bool_and(onward IS NOT NULL)
)
SELECT origin AS bom_uuid,
       CASE WHEN orphan = origin THEN 'orphan' WHEN orphan IS NOT NULL THEN 'below_orphan'
            WHEN comes_back THEN 'in_cycle' ELSE 'below_cycle' END AS reason,
       coalesce(orphan, cycle_start) AS anchor_uuid
FROM ends
