SELECT DISTINCT trim(part_no, ' ') AS part_id, nullif(trim(part_name, ' '), '') AS part_name,
       coalesce(MAP {'P': 'Buy', 'M': 'Make', 'S': 'OutSource', 'X': 'Virtual'}[translate(code, 'pmsx', 'PMSX')], code)
           AS part_type,
       nullif(trim(part_spec, ' '), '') AS part_spec, coalesce(nullif(trim(produce_unit, ' '), ''), 'EA') AS uom
FROM (SELECT *, nullif(trim(part_type, ' '), '') AS code FROM material) WHERE part_no IS NOT NULL
