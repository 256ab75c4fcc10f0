WITH extracted AS (
    SELECT @strip(order_no) AS node_key, min(create_datetime)::DATE AS created_on,
           min(nullif(customer_code, '')) AS customer, min(order_due_date) AS requested_due_date
    FROM salesorder WHERE node_key IS NOT NULL GROUP BY 1
)
SELECT node_key AS sales_order_id, coalesce(@date(given['orderDate']), created_on) AS order_date,
       coalesce(given['customerCode'], customer) AS customer_code, requested_due_date
FROM extracted FULL JOIN (FROM file_nodes WHERE node_label = 'SalesOrder') USING (node_key)
