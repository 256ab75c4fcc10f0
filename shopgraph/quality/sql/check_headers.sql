WITH listed AS (FROM node_rows SEMI JOIN labels USING (node_label))
SELECT *, count(*) AS row_count
FROM (SELECT node_label, 'unknown_label' AS finding, NULL AS header_name
      FROM node_rows ANTI JOIN labels USING (node_label)
      UNION ALL
      SELECT node_label, 'no_key_header', NULL FROM listed
      WHERE row_no NOT IN (SELECT row_no FROM node_cells JOIN label_headers USING (node_label, header)
                           WHERE property = 'key')
      UNION ALL
      SELECT node_label, 'unknown_header', header
      FROM node_cells SEMI JOIN labels USING (node_label) ANTI JOIN label_headers USING (node_label, header))
GROUP BY ALL
