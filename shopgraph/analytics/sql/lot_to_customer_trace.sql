WITH buyers AS (
    SELECT work_order_id, @strip(order_no) AS order_no, @strip(customer_code) AS customer_code
    FROM live JOIN salesorder ON item_id = @strip(oid)
)
SELECT DISTINCT @strip(attr_value) AS lot_id, target_id AS work_order_id, order_no, customer_code
FROM attributes JOIN belongs USING (event_id)
LEFT JOIN buyers ON buyers.work_order_id = target_id AND order_no IS NOT NULL
WHERE attr_key = 'lotId' AND lot_id IS NOT NULL AND rel_type = 'RELATES_TO'
