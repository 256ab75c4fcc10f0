SELECT event_id, event_type, NOT bool_or(rel_type = 'RELATES_TO') AS missing_work_order,
       NOT bool_or(rel_type = 'AT_SEGMENT') AS missing_segment
FROM belongs GROUP BY 1, 2 HAVING missing_work_order OR missing_segment
