SELECT customer_id, report_period, count_order FROM ${customer_report}
