SELECT DISTINCT customer_name, customer_email, customer_address, customer_birthday
FROM ${staged_records}
