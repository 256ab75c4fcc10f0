WITH delays AS (
    SELECT src_id AS node_key, step_id, epoch(max(report_time) - planned_end) / 3600 AS hours
    FROM edges JOIN steps ON step_id = dst_id LEFT JOIN step_reports USING (step_id)
    WHERE rel_type = 'HAS_PRODUCTION_KANBAN' AND is_planned GROUP BY src_id, step_id, planned_end
)
SELECT node_key AS schedule_id, given['scheduleStatus'] AS schedule_status, count(step_id) AS step_count,
       count(hours) AS measured_steps, count(*) FILTER (hours <= 0) AS on_time_steps,
       avg(hours) FILTER (hours > 0) AS mean_late_hours
FROM file_nodes LEFT JOIN delays USING (node_key) WHERE node_label = 'OperationsSchedule' GROUP BY 1, 2
