SELECT COLUMNS('customer_(.*)') AS '\1' FROM d_customer
