WITH paused AS (
    SELECT *, occurred_at - lag(occurred_at) OVER (PARTITION BY agent_id ORDER BY occurred_at)
              >= INTERVAL 1 HOUR AS resumes
    FROM (SELECT DISTINCT agent_id, event_id, occurred_at FROM accepted WHERE agent_id IS NOT NULL)
)
SELECT agent_id, min(occurred_at) AS session_start, max(occurred_at) AS session_end, count(*) AS activity_count
FROM (SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY agent_id ORDER BY occurred_at) AS session_no FROM paused)
GROUP BY agent_id, session_no
