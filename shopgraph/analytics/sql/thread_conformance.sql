SELECT threads.*, count(*) FILTER (cause = 'triggers') AS designed_links,
       count(*) FILTER (cause = 'unspecified') AS unspecified_links, avg((cause = 'triggers')::INT) AS conformance
FROM (SELECT thread_id, count(*) AS event_count, min(occurred_at) AS first_at, max(occurred_at) AS last_at
      FROM thread_order GROUP BY 1) threads
LEFT JOIN thread_links USING (thread_id) GROUP BY ALL
