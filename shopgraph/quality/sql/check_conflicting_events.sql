SELECT event_id, count(*) AS accepted_rows, count(DISTINCT event_type) AS type_count,
       count(DISTINCT occurred_at) AS time_count, count(DISTINCT thread_id) AS thread_count
FROM accepted GROUP BY 1 HAVING greatest(type_count, time_count, thread_count) > 1
