SELECT *, row_number() OVER (ORDER BY round(reported_qty, 3) DESC, work_center_id) AS output_rank
FROM (SELECT work_center_id, coalesce(sum(qty), 0) AS reported_qty,
             coalesce(sum(qty) FILTER (report_time >= '2025-12-25'), 0) AS qty_7d
      FROM step_centers JOIN step_reports USING (step_id) GROUP BY 1)
