SELECT src_event_id, dst_event_id, @strip(rules.guard) AS guard,
       CASE WHEN guard_key IS NULL THEN 'unsupported' WHEN attr_value IS NULL THEN 'missing_key'
            WHEN attr_value <> guard_value THEN 'wrong_value' END AS finding,
       attr_value AS actual_value
FROM links JOIN rules USING (from_type, to_type)
LEFT JOIN attributes ON event_id = src_event_id AND attr_key = guard_key
WHERE @strip(rules.guard) IS NOT NULL AND finding IS NOT NULL
