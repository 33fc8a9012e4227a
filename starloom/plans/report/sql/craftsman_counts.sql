SELECT customer_id, craftsman_id, count(*) AS count_craftsman_orders
FROM ${joined_orders}
GROUP BY ALL
