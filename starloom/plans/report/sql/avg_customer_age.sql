SELECT customer_id, report_period, count(*) AS count_order, avg(customer_age) AS avg_age_customer
FROM ${joined_orders}
JOIN ${customer_age} USING (customer_id)
GROUP BY ALL
