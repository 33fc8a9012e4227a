SELECT * FROM src1_orders_wide
