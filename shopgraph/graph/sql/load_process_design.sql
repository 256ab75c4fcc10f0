WITH types AS (
    SELECT @strip(event_type) AS event_type,
           arg_max(nullif(event_type_zh_tw, ''), row_no) AS label_zh_tw,
           arg_max(nullif(description, ''), row_no) AS description
    FROM event_types GROUP BY 1
)
SELECT types.*, to_type, guard, guard_zh, notes FROM types LEFT JOIN rules ON from_type = event_type
WHERE event_type IS NOT NULL
