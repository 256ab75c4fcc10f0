SELECT process_id, process_name AS name, 'N' AS is_outsourced, create_datetime, update_datetime FROM mfg_process
