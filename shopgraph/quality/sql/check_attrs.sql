SELECT row_no, event_id, 'not_an_object' AS finding, NULL AS attr_key
FROM attr_objects WHERE object IS NULL AND @strip(attrs) IS NOT NULL
UNION
SELECT row_no, event_id,
       IF(attr_key IN ('eventId', 'eventType', 'occurredAt', 'threadId'), 'reserved_key', 'unknown_key'), attr_key
FROM attr_members
WHERE NOT CASE WHEN event_type = 'OperationCheckOut' THEN attr_key IN ('isFinalSegment', 'isOutsourced', 'reportQty')
               WHEN event_type IN ('ReceiveProductionToWarehouse', 'ReceiveOutsourcedToWarehouse')
               THEN attr_key IN ('locationId', 'lotId')
               ELSE event_type = 'InspectLot' AND attr_key = 'verdict' END
