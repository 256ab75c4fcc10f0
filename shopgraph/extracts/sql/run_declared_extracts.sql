SELECT *, rows_written = 0 AS is_empty
FROM (SELECT 'n_SalesOrder' AS job_name, count(*) AS rows_written FROM {extract_sales_orders}
      UNION ALL SELECT 'n_SalesOrderItem', count(*) FROM {extract_sales_order_items}
      UNION ALL SELECT 'n_WorkOrder', count(*) FROM {extract_work_orders}
      UNION ALL SELECT 'n_Process', count(*) FROM mfg_process
      UNION ALL SELECT 'n_WorkCenter', count(*) FROM workcenter)
