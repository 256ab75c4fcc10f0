SELECT node_key AS kanban_id, given['isControl'] AS is_control, given['isTaktPoint'] AS is_takt_point,
       given['isMarkAsDelete'] AS is_mark_as_delete, @time(given['expectStartDatetime']) AS expect_start_datetime,
       @time(given['expectEndDatetime']) AS expect_end_datetime, @number(given['quantityPlanned']) AS quantity_planned,
       @number(given['quantityCompleted']) AS quantity_completed
FROM file_nodes WHERE node_label = 'ProductionKanban'
