SELECT customer_id, report_period, sum(product_price)::DECIMAL(25, 2) AS customer_money
FROM ${joined_orders}
GROUP BY ALL
