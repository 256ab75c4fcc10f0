WITH RECURSIVE reach AS (
    SELECT DISTINCT @strip(order_no) AS sales_order, work_order_id
    FROM salesorder LEFT JOIN live ON item_id = @strip(oid) WHERE sales_order IS NOT NULL
), connected (sales_order, other) AS (
    SELECT sales_order, sales_order FROM reach
    UNION
    SELECT connected.sales_order, far.sales_order
    FROM connected JOIN reach near ON near.sales_order = other JOIN reach far ON far.work_order_id = near.work_order_id
)
SELECT connected.sales_order AS order_no, min(other) AS group_id, count(DISTINCT other) AS group_orders,
       count(DISTINCT work_order_id) AS group_work_orders
FROM connected JOIN reach ON reach.sales_order = other GROUP BY 1
