SELECT
    customer_id,
    year(age(TIMESTAMP '2024-07-15', customer_birthday::TIMESTAMP))::INT AS customer_age
FROM d_customer
