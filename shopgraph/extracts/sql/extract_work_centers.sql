SELECT work_center_id, work_center_name, region_code, calendar_id, '' AS work_center_status FROM workcenter
