FROM (SELECT 'HAS_ITEM' AS rel_type, @strip(order_no) AS src_id, @strip(oid) AS dst_id FROM salesorder
      UNION SELECT 'REQUIRED_PART', @strip(oid), @strip(product_no) FROM salesorder
      UNION SELECT 'CREATES_WORK_ORDER', item_id, work_order_id FROM live)
WHERE src_id IS NOT NULL AND dst_id IS NOT NULL
