WITH threads AS (
    SELECT string_agg(event_type, '>' ORDER BY event_no) FILTER (appearance = 1) AS variant, count(*) AS events,
           date_diff('microsecond', min(occurred_at), max(occurred_at)) / 1e6 AS seconds
    FROM (SELECT *, row_number() OVER (PARTITION BY thread_id, event_type ORDER BY event_no) AS appearance
          FROM thread_order)
    GROUP BY thread_id
)
SELECT variant, count(*) AS thread_count, sum(events)::BIGINT AS event_count, avg(seconds) AS mean_seconds
FROM threads GROUP BY 1
