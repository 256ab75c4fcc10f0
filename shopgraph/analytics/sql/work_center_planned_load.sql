SELECT work_center_id, midnight::DATE AS plan_day, count(*) AS step_count,
       sum(epoch(least(planned_end, midnight + INTERVAL 1 DAY) - greatest(planned_start, midnight))) / 3600
           AS planned_hours
FROM (SELECT *, unnest(range(planned_start::DATE, planned_end, INTERVAL 1 DAY)) AS midnight FROM bookings)
GROUP BY 1, 2
