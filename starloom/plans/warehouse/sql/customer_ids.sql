SELECT customer_name, customer_email, min(customer_id) AS customer_id
FROM d_customer
GROUP BY ALL
