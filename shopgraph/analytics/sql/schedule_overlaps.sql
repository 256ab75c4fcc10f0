SELECT work_center_id, one.step_id, one.planned_start, one.planned_end, count(*) AS overlap_count
FROM bookings one JOIN bookings other USING (work_center_id)
WHERE one.step_id <> other.step_id AND one.planned_start < other.planned_end AND other.planned_start < one.planned_end
GROUP BY ALL
