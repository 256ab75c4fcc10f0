-- The order lines due from :from and before :to.
FROM salesorder
|> WHERE order_due_date >= :from AND order_due_date < :to
|> SELECT oid AS salesOrderItemId, seq_no AS seqNo, product_no AS partId, order_qty AS requiredQuantity,
          order_due_date AS itemRequestedDueDate
