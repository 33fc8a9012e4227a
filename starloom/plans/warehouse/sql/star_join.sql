SELECT COLUMNS('^order_'), COLUMNS('^craftsman_'), COLUMNS('^product_'), COLUMNS('^customer_')
FROM f_order
JOIN d_craftsman USING (craftsman_id)
JOIN d_product USING (product_id)
JOIN d_customer USING (customer_id)
