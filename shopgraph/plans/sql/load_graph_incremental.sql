WITH deliveries AS (
    SELECT load_no, lead(load_no) OVER (ORDER BY load_no) AS next_load_no
    FROM (SELECT load_no FROM node_rows UNION SELECT load_no FROM edge_rows UNION SELECT load_no FROM shop_events)
), lasting (table_name, since) AS (
    -- Everything but a link stays once it has appeared.
    SELECT node_label, since FROM nodes
    UNION ALL SELECT concat_ws('-', src_label, rel_type, dst_label), since FROM edges JOIN relations USING (rel_type)
    UNION ALL SELECT concat_ws('-', 'Event', rel_type, label), min(load_no) FROM mentions
              GROUP BY rel_type, label, event_id, target_id
    UNION ALL SELECT 'Event', min(load_no) FROM accepted GROUP BY event_id
    UNION ALL SELECT 'EventType', NULL FROM declared
    UNION ALL SELECT 'EventType-TRIGGERS-EventType', NULL FROM rules
), members AS (
    SELECT DISTINCT deliveries.load_no, thread_id, event_id,
           first(occurred_at) OVER (PARTITION BY deliveries.load_no, event_id ORDER BY row_no) AS first_at
    FROM deliveries JOIN accepted ON accepted.load_no <= deliveries.load_no
), pairs AS (
    SELECT DISTINCT load_no, event_id,
           lead(event_id) OVER (PARTITION BY load_no, thread_id ORDER BY first_at, event_id) AS next_id
    FROM members QUALIFY next_id IS NOT NULL
), pairs_before AS (
    SELECT next_load_no AS load_no, event_id, next_id FROM pairs JOIN deliveries USING (load_no)
), changes (table_name, load_no, step) AS (
    SELECT table_name, greatest(since, (SELECT min(load_no) FROM deliveries)), 1 FROM lasting
    UNION ALL SELECT 'Event-NEXT-Event', load_no, 1 FROM (FROM pairs EXCEPT FROM pairs_before)
    UNION ALL SELECT 'Event-NEXT-Event', load_no, -1 FROM (FROM pairs_before EXCEPT FROM pairs)
), counted AS (
    SELECT load_no, table_name, count(*) FILTER (step = 1) AS added, count(*) FILTER (step = -1) AS removed
    FROM (SELECT load_no, unnest((SELECT list(table_name) FROM {load_graph})) AS table_name FROM deliveries)
    LEFT JOIN changes USING (load_no, table_name) GROUP BY 1, 2
)
SELECT load_no, table_name, (sum(added - removed) OVER (PARTITION BY table_name ORDER BY load_no))::BIGINT AS row_count,
       added, removed
FROM counted
