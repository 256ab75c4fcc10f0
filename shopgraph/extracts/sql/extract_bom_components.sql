SELECT bom_uuid AS bom_component_id, parent_uuid AS bom_id, trim(part_no, ' ') AS child_part_id,
       CASE WHEN regexp_matches(seq, '^ *\+?\d') THEN try_cast(regexp_extract(seq, '\d+') AS BIGINT)
            WHEN NOT regexp_matches(seq, '^ *-') THEN 0 END AS component_no,
       try_cast(@digits(quantity) AS DECIMAL(18, 6)) AS quantity,
       coalesce(nullif(trim(unit, ' '), ''), 'EA') AS uom, NULL::DOUBLE AS scrap_rate,
       nullif(trim(group_code, ' '), '') AS alt_group, nullif(trim(part_type, ' '), '') AS part_type,
       '' AS effective_from, coalesce(expire_datetime, valid_datetime) AS effective_to, coalesce(spec, '') AS note
FROM bom WHERE parent_uuid IS NOT NULL AND part_no IS NOT NULL
