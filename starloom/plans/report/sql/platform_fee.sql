SELECT customer_id, report_period, platform_money FROM ${customer_report}
