WITH reached AS (
    SELECT DISTINCT segment.src_id AS report_id, process.dst_id AS process_id
    FROM edges segment JOIN edges process ON process.src_id = segment.dst_id
    WHERE segment.rel_type = 'FOR_PRODUCT_SEGMENT' AND process.rel_type = 'REALIZES'
)
SELECT process_id, date_trunc('month', report_time)::DATE AS report_month, count(*) AS report_count,
       sum(coalesce(qty, 0)) AS good_qty, sum(coalesce(scrapped, 0)) AS scrapped_qty,
       IF(good_qty + scrapped_qty > 0, scrapped_qty / (good_qty + scrapped_qty), NULL) AS scrap_rate
FROM reached JOIN reports USING (report_id) GROUP BY 1, 2
