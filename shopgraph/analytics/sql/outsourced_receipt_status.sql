SELECT *, CASE WHEN used_at < produced_at THEN 'used_early' WHEN used_at >= produced_at THEN 'matched'
               WHEN produced_at IS NOT NULL THEN 'awaiting_warehouse' WHEN used_at IS NOT NULL THEN 'never_issued'
               ELSE 'no_events' END AS receipt_state,
       date_diff('microsecond', produced_at, used_at) / 3.6e9 AS lead_hours
FROM (SELECT node_key AS receipt_id, given['vendorId'] AS vendor_id,
             min(occurred_at) FILTER (rel_type = 'PRODUCES') AS produced_at,
             min(occurred_at) FILTER (rel_type = 'USES') AS used_at
      FROM nodes LEFT JOIN belongs ON target_id = node_key WHERE node_label = 'OutsourcedGoodsReceipt' GROUP BY 1, 2)
