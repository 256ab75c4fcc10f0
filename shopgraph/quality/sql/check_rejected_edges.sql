SELECT row_no, rel_type, src_id, dst_id,
       CASE WHEN src_label IS NULL THEN 'unknown_type'
            WHEN @strip(src_id) IS NULL OR @strip(dst_id) IS NULL THEN 'blank_id'
            WHEN source.node_key IS NULL THEN IF(target.node_key IS NULL, 'both_unknown', 'source_unknown')
            WHEN target.node_key IS NULL THEN 'target_unknown' END AS reason
FROM edge_rows LEFT JOIN (FROM relations WHERE from_files) USING (rel_type)
LEFT JOIN nodes source ON source.node_label = src_label AND source.node_key = @strip(src_id)
LEFT JOIN nodes target ON target.node_label = dst_label AND target.node_key = @strip(dst_id)
WHERE reason IS NOT NULL
