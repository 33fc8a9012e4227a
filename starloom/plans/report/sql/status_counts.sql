SELECT customer_id, report_period, COLUMNS('count_order_.*') FROM ${customer_report}
