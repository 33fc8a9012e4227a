SELECT order_id, customer_id, report_period, changed_at FROM ${joined_orders} WHERE is_changed
