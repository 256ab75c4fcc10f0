WITH quantities AS (
    SELECT row_no, last(attr_value ORDER BY place) AS text FROM attr_members WHERE attr_key = 'reportQty' GROUP BY 1
)
SELECT date_trunc('hour', occurred_at) AS hour_start, system_name AS source_system, event_type, count(*) AS event_count,
       coalesce(sum(@number(text)), 0) AS report_qty
FROM first_rows LEFT JOIN quantities USING (row_no) GROUP BY 1, 2, 3
