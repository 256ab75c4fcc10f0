SELECT target_id AS segment_id, count(*) AS run_count, avg(seconds) AS mean_seconds,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
       list(seconds ORDER BY seconds)[(9 * count(*) + 9) // 10] AS p90_seconds, max(seconds) AS max_seconds
FROM links JOIN belongs ON event_id = dst_event_id AND rel_type = 'AT_SEGMENT'
WHERE from_type = 'OperationCheckIn' AND to_type = 'OperationCheckOut' GROUP BY 1
