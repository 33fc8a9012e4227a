SELECT customer_id, report_period, count(DISTINCT order_id) AS count_order
FROM ${joined_orders}
GROUP BY ALL
