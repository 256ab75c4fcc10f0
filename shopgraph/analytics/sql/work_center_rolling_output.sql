SELECT *, sum(day_qty) OVER (PARTITION BY work_center_id ORDER BY report_day RANGE INTERVAL 6 DAY PRECEDING) AS qty_7d
FROM (SELECT work_center_id, report_time::DATE AS report_day, sum(coalesce(qty, 0)) AS day_qty
      FROM step_centers JOIN step_reports USING (step_id) WHERE report_time IS NOT NULL GROUP BY 1, 2)
