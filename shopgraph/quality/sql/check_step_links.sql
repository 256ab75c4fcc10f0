SELECT step_id,
       step_id NOT IN (SELECT dst_id FROM edges WHERE rel_type = 'HAS_PRODUCTION_KANBAN') AS missing_schedule,
       step_id NOT IN (SELECT src_id FROM edges WHERE rel_type = 'BELONGS_TO_WORK_ORDER') AS missing_work_order,
       step_id NOT IN (SELECT src_id FROM edges WHERE rel_type = 'EXECUTES_PRODUCT_SEGMENT') AS missing_segment,
       step_id NOT IN (SELECT step_id FROM step_centers) AS missing_work_center
FROM steps WHERE missing_schedule OR missing_work_order OR missing_segment OR missing_work_center
