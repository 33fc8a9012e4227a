SELECT customer_id, report_period, median(diff_order_date) AS median_time_order_completed
FROM ${joined_orders}
GROUP BY ALL
