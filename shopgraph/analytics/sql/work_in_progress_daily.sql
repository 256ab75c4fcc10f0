WITH spans AS (
    SELECT min(occurred_at)::DATE AS opened_on,
           (min(occurred_at) FILTER (event_type = 'CompleteWorkOrder'))::DATE AS closed_on
    FROM belongs WHERE rel_type = 'RELATES_TO' GROUP BY target_id
)
SELECT work_day, count(*) FILTER (opened_on = work_day) AS opened, count(*) FILTER (closed_on = work_day) AS closed,
       count(*) FILTER (closed_on IS NULL OR closed_on > work_day) AS open_at_end
FROM (SELECT unnest(generate_series(min(opened_on), max(greatest(opened_on, closed_on)), INTERVAL 1 DAY))::DATE
                 AS work_day
      FROM spans)
JOIN spans ON opened_on <= work_day GROUP BY 1
