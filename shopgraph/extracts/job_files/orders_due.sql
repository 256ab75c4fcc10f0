-- One row per order that has a line due from :from and before :to.
FROM salesorder
|> WHERE order_due_date >= :from AND order_due_date < :to
|> AGGREGATE min(create_datetime) AS orderDate, min(order_due_date) AS orderRequestedDueDate,
             min(customer_code) AS customerId
   GROUP BY order_no AS orderNo
|> SELECT orderNo AS salesOrderId, orderNo, orderDate, orderRequestedDueDate, 'TWD' AS currency, customerId,
          'confirmed' AS salesOrderStatus
