SELECT node_key AS bom_id, given['version'] AS version, given['siteId'] AS site_id, given['note'] AS note,
       part AS for_part_id,
       headers IS NOT NULL AS in_extract, coalesce(lines, 0) AS amendments
FROM (SELECT @strip(bom_id) AS node_key, min(nullif(for_part_id, '')) AS part, count(*) AS headers
      FROM {extract_boms} WHERE node_key IS NOT NULL GROUP BY 1)
FULL JOIN (SELECT node_key, given, count(*) AS lines FROM file_nodes JOIN good_node_rows USING (node_label, node_key)
           WHERE node_label = 'BOM' GROUP BY ALL) USING (node_key)
