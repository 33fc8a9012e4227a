SELECT DISTINCT customer_id FROM ${flag_existing} WHERE exist_customer_id IS NOT NULL
