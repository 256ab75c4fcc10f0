SELECT DISTINCT doc_id AS receipt_id, issue.event_id AS issue_event_id, issue.occurred_at AS issued_at,
       arrival.event_id AS arrival_event_id, arrival.occurred_at AS arrived_at,
       date_diff('microsecond', issued_at, arrived_at) / 3.6e9 AS lead_hours
FROM accepted issue JOIN accepted arrival USING (doc_id)
WHERE issue.event_type = 'GenerateOutsourcedGoodsReceipt' AND arrival.event_type = 'ReceiveOutsourcedToWarehouse'
  AND arrived_at BETWEEN issued_at AND issued_at + INTERVAL 72 HOUR
