SELECT customer_id, customer_name, customer_email, false AS is_new FROM d_customer
UNION ALL
SELECT
    (SELECT coalesce(max(customer_id), 0) FROM d_customer)
    + row_number() OVER (ORDER BY customer_name, customer_email),
    *, true
FROM (
    SELECT customer_name, customer_email FROM ext_customers
    EXCEPT
    SELECT customer_name, customer_email FROM d_customer
)
WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL
