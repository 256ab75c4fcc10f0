SELECT report_id, qty, scrapped AS quantity_scrapped, started AS actual_start_time, ended AS actual_end_time,
       count(*) AS merged_rows
FROM reports JOIN good_node_rows ON node_label = 'ProductionReport' AND node_key = report_id GROUP BY ALL
