SELECT customer_id, report_period, platform_money, avg_price_order FROM ${customer_report}
