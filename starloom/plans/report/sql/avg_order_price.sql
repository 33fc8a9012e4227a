SELECT customer_id, report_period, avg_price_order FROM ${customer_report}
