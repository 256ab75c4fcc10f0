SELECT node_key AS operator_id, date_trunc('month', report_time)::DATE AS report_month, given['name'] AS operator_name,
       count(*) AS report_count, sum(coalesce(qty, 0)) AS good_qty, sum(coalesce(scrapped, 0)) AS scrapped_qty,
       sum(coalesce(seconds, 0)) / 3600 AS reported_hours
FROM reports JOIN edges ON rel_type = 'PERFORMED_BY' AND src_id = report_id
JOIN file_nodes ON node_label = 'Operator' AND node_key = dst_id
WHERE report_time IS NOT NULL GROUP BY 1, 2, 3
